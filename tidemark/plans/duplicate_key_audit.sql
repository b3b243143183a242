WITH k(table_name, k) AS (
  SELECT 'shop_customers', NULLIF(trim(customer_id, ' '), '') FROM shop_customers
  UNION ALL SELECT 'shop_products', NULLIF(trim(product_id, ' '), '') FROM shop_products
  UNION ALL SELECT 'shop_orders', NULLIF(trim(order_id, ' '), '') FROM shop_orders
  UNION ALL SELECT 'shop_payments', NULLIF(trim(transaction_id, ' '), '') FROM shop_payments
  UNION ALL SELECT 'shop_events', NULLIF(trim(event_id, ' '), '') FROM shop_events
), g AS (SELECT table_name, k, COUNT(*) AS n FROM k GROUP BY table_name, k)
SELECT table_name, CAST(SUM(n) AS BIGINT) AS rows, COUNT(k) AS distinct_keys, CAST(SUM(n - 1) AS BIGINT) AS duplicates
FROM g GROUP BY table_name
