SELECT * FROM (WITH t AS (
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
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.customers')
SELECT 'customers' AS entity, t.source_file, COUNT(*) AS late_rows, MIN(t.updated_at) AS oldest_updated_at, MAX(t.updated_at) AS newest_updated_at
FROM t, m WHERE t.updated_at < m.m GROUP BY t.source_file)
UNION ALL
SELECT * FROM (WITH t AS (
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
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.products')
SELECT 'products' AS entity, t.source_file, COUNT(*) AS late_rows, MIN(t.updated_at) AS oldest_updated_at, MAX(t.updated_at) AS newest_updated_at
FROM t, m WHERE t.updated_at < m.m GROUP BY t.source_file)
UNION ALL
SELECT * FROM (WITH t AS (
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
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.orders')
SELECT 'orders' AS entity, t.source_file, COUNT(*) AS late_rows, MIN(t.updated_at) AS oldest_updated_at, MAX(t.updated_at) AS newest_updated_at
FROM t, m WHERE t.updated_at < m.m GROUP BY t.source_file)
UNION ALL
SELECT * FROM (WITH t AS (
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
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.transactions')
SELECT 'transactions' AS entity, t.source_file, COUNT(*) AS late_rows, MIN(t.updated_at) AS oldest_updated_at, MAX(t.updated_at) AS newest_updated_at
FROM t, m WHERE t.updated_at < m.m GROUP BY t.source_file)
