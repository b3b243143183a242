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
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_ts DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST, order_status DESC NULLS LAST, updated_at DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM t WHERE order_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM t WHERE order_id IS NULL
