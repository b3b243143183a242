SELECT 'customers' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n > 0) AS rejected_rows, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations FROM (
WITH t AS (
SELECT
  NULLIF(trim(customer_id, ' '), '') AS customer_id,
  NULLIF(trim(email, ' '), '') AS email,
  NULLIF(trim(full_name, ' '), '') AS full_name,
  NULLIF(trim(city, ' '), '') AS city,
  NULLIF(trim(state, ' '), '') AS state,
  CASE WHEN regexp_full_match(NULLIF(trim(created_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(created_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS created_at,
  CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
  NULLIF(trim(source_file, ' '), '') AS source_file
FROM shop_customers
), l AS (
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, customer_id DESC NULLS LAST, email DESC NULLS LAST, full_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn FROM t WHERE customer_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM t WHERE customer_id IS NULL
)
SELECT CASE WHEN COALESCE(customer_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(email IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(created_at IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END AS n FROM l)
UNION ALL
SELECT 'products' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n > 0) AS rejected_rows, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations FROM (
WITH t AS (
SELECT
  NULLIF(trim(product_id, ' '), '') AS product_id,
  NULLIF(trim(sku, ' '), '') AS sku,
  NULLIF(trim(product_name, ' '), '') AS product_name,
  NULLIF(trim(category, ' '), '') AS category,
  CASE WHEN regexp_full_match(NULLIF(trim(unit_price, ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim(unit_price, ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS unit_price,
  CASE WHEN lower(NULLIF(trim(is_active, ' '), '')) IN ('true','t','yes','y','1') THEN true WHEN lower(NULLIF(trim(is_active, ' '), '')) IN ('false','f','no','n','0') THEN false END AS is_active,
  CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
  source_file AS source_file
FROM shop_products
), l AS (
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, product_id DESC NULLS LAST, sku DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST, is_active DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn FROM t WHERE product_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM t WHERE product_id IS NULL
)
SELECT CASE WHEN COALESCE(product_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(unit_price IS NULL OR unit_price <= 0, true) THEN 1 ELSE 0 END AS n FROM l)
UNION ALL
SELECT 'orders' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n > 0) AS rejected_rows, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations FROM (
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
), l AS (
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_ts DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST, order_status DESC NULLS LAST, updated_at DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM t WHERE order_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM t WHERE order_id IS NULL
)
SELECT CASE WHEN COALESCE(order_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(customer_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(quantity IS NULL OR quantity <= 0, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(order_ts IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(unit_price IS NULL OR unit_price <= 0 OR discount_amount IS NULL OR discount_amount < 0, true) THEN 1 ELSE 0 END AS n FROM l)
UNION ALL
SELECT 'transactions' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n > 0) AS rejected_rows, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations FROM (
WITH t AS (
SELECT
  NULLIF(trim(transaction_id, ' '), '') AS transaction_id,
  NULLIF(trim(order_id, ' '), '') AS order_id,
  CASE WHEN regexp_full_match(NULLIF(trim(transaction_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(transaction_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS transaction_ts,
  NULLIF(trim(payment_method, ' '), '') AS payment_method,
  NULLIF(trim(payment_status, ' '), '') AS payment_status,
  CASE WHEN regexp_full_match(NULLIF(trim(amount, ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim(amount, ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS amount,
  NULLIF(trim(currency, ' '), '') AS currency,
  CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
  CAST(CASE WHEN regexp_full_match(NULLIF(trim(transaction_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(transaction_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS transaction_date,
  source_file AS source_file
FROM shop_payments
), l AS (
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, transaction_id DESC NULLS LAST, order_id DESC NULLS LAST, transaction_ts DESC NULLS LAST, payment_method DESC NULLS LAST, payment_status DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, updated_at DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn FROM t WHERE transaction_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM t WHERE transaction_id IS NULL
)
SELECT CASE WHEN COALESCE(transaction_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(order_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(transaction_ts IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(amount IS NULL OR amount <= 0, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(currency IS NULL OR currency <> 'BRL', true) THEN 1 ELSE 0 END AS n FROM l)
UNION ALL
SELECT 'events' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n > 0) AS rejected_rows, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations FROM (
WITH t AS (
SELECT
  NULLIF(trim(event_id, ' '), '') AS event_id,
  NULLIF(trim(customer_id, ' '), '') AS customer_id,
  NULLIF(trim(session_id, ' '), '') AS session_id,
  CASE WHEN regexp_full_match(NULLIF(trim(event_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(event_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS event_ts,
  NULLIF(trim(event_type, ' '), '') AS event_type,
  NULLIF(trim(product_id, ' '), '') AS product_id,
  NULLIF(trim(device_type, ' '), '') AS device_type,
  CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
  CAST(CASE WHEN regexp_full_match(NULLIF(trim(event_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(event_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS event_date,
  source_file AS source_file
FROM shop_events
), l AS (
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, event_id DESC NULLS LAST, customer_id DESC NULLS LAST, session_id DESC NULLS LAST, event_ts DESC NULLS LAST, event_type DESC NULLS LAST, product_id DESC NULLS LAST, device_type DESC NULLS LAST, updated_at DESC NULLS LAST, event_date DESC NULLS LAST) AS rn FROM t WHERE event_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM t WHERE event_id IS NULL
)
SELECT CASE WHEN COALESCE(event_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(session_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(event_ts IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END AS n FROM l)
