SELECT 'customers' AS entity, COUNT(*) AS rows FROM shop_customers
UNION ALL SELECT 'products', COUNT(*) FROM shop_products
UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'transactions', COUNT(*) FROM shop_payments
UNION ALL SELECT 'events', COUNT(*) FROM shop_events
