SELECT 'shop_customers' AS table_name, COUNT(*) FILTER (WHERE NULLIF(trim(customer_id, ' '), '') IS NULL) AS null_keys FROM shop_customers
UNION ALL SELECT 'shop_products', COUNT(*) FILTER (WHERE NULLIF(trim(product_id, ' '), '') IS NULL) FROM shop_products
UNION ALL SELECT 'shop_orders', COUNT(*) FILTER (WHERE NULLIF(trim(order_id, ' '), '') IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_payments', COUNT(*) FILTER (WHERE NULLIF(trim(transaction_id, ' '), '') IS NULL) FROM shop_payments
UNION ALL SELECT 'shop_events', COUNT(*) FILTER (WHERE NULLIF(trim(event_id, ' '), '') IS NULL) FROM shop_events
