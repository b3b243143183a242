WITH t(table_name, k) AS (
  SELECT 'customer_state', customer_id FROM customer_state
  UNION ALL SELECT 'product_state', product_id FROM product_state
  UNION ALL SELECT 'order_state', order_id FROM order_state
  UNION ALL SELECT 'payment_state', transaction_id FROM payment_state
  UNION ALL SELECT 'event_state', event_id FROM event_state
), g AS (SELECT table_name, k, COUNT(*) AS n FROM t GROUP BY table_name, k)
SELECT table_name, SUM(n) AS rows, SUM(n - 1) AS duplicate_keys,
       SUM(CASE WHEN k IS NULL OR k = '' THEN n ELSE 0 END) AS null_keys,
       SUM(n - 1) = 0 AND SUM(CASE WHEN k IS NULL OR k = '' THEN n ELSE 0 END) = 0 AS passed
FROM g GROUP BY table_name
