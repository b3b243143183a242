SELECT 'customer_state' AS table_name, COUNT(*) AS rows FROM customer_state
UNION ALL SELECT 'product_state', COUNT(*) FROM product_state
UNION ALL SELECT 'order_state', COUNT(*) FROM order_state
UNION ALL SELECT 'payment_state', COUNT(*) FROM payment_state
UNION ALL SELECT 'event_state', COUNT(*) FROM event_state
