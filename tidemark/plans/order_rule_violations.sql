WITH t AS (
SELECT
  NULLIF(trim(order_id, ' '), '') AS order_id,
  NULLIF(trim(customer_id, ' '), '') AS customer_id,
  NULLIF(trim(product_id, ' '), '') AS product_id,
  CASE WHEN regexp_full_match(NULLIF(trim(order_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(order_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS order_ts,
  CASE WHEN regexp_full_match(NULLIF(trim(quantity, ' '), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(trim(quantity, ' '), '') AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(NULLIF(trim(unit_price, ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim(unit_price, ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS unit_price,
  CASE WHEN regexp_full_match(NULLIF(trim(discount_amount, ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim(discount_amount, ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS discount_amount,
  NULLIF(trim(order_status, ' '), '') AS order_status,
  CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
  CAST(CASE WHEN regexp_full_match(NULLIF(trim(order_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(order_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS order_date,
  source_file AS source_file
FROM shop_orders
)
SELECT DISTINCT t.*, 'missing_order_id' AS rejection_reason FROM t WHERE COALESCE(order_id IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'missing_customer_id' AS rejection_reason FROM t WHERE COALESCE(customer_id IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'invalid_quantity' AS rejection_reason FROM t WHERE COALESCE(quantity IS NULL OR quantity <= 0, true)
UNION ALL
SELECT DISTINCT t.*, 'invalid_order_ts' AS rejection_reason FROM t WHERE COALESCE(order_ts IS NULL OR updated_at IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'invalid_order_amount' AS rejection_reason FROM t WHERE COALESCE(unit_price IS NULL OR unit_price <= 0 OR discount_amount IS NULL OR discount_amount < 0, true)
