SELECT DISTINCT * FROM shop_orders
