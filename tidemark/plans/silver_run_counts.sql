SELECT * FROM (WITH
parsed AS (
  SELECT
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.customer_id') END), ' '), '') AS customer_id,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.email') END), ' '), '') AS email,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.full_name') END), ' '), '') AS full_name,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.city') END), ' '), '') AS city,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.state') END), ' '), '') AS state,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.created_at') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.created_at') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS created_at,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
    source_system,
    source_file,
    timezone('UTC', ingestion_ts) AS ingestion_ts,
    batch_id,
    payload
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM bronze_log WHERE entity = 'customers') b
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.customers'),
inc AS (SELECT p.* FROM parsed p, m WHERE m.m IS NULL OR p.updated_at IS NULL OR p.updated_at >= m.m),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, payload DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM inc WHERE customer_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM inc WHERE customer_id IS NULL
),
checked AS (SELECT *, CASE WHEN COALESCE(customer_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(email IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(created_at IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END AS n_failed FROM latest)
SELECT 'customers' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n_failed = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n_failed > 0) AS rejected_rows, CAST(COALESCE(SUM(n_failed), 0) AS BIGINT) AS violations FROM checked)
UNION ALL
SELECT * FROM (WITH
parsed AS (
  SELECT
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.product_id') END), ' '), '') AS product_id,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.sku') END), ' '), '') AS sku,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.product_name') END), ' '), '') AS product_name,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.category') END), ' '), '') AS category,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.unit_price') END), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.unit_price') END), ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS unit_price,
    CASE WHEN lower(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.is_active') END), ' '), '')) IN ('true','t','yes','y','1') THEN true WHEN lower(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.is_active') END), ' '), '')) IN ('false','f','no','n','0') THEN false END AS is_active,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
    source_system,
    source_file,
    timezone('UTC', ingestion_ts) AS ingestion_ts,
    batch_id,
    payload
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM bronze_log WHERE entity = 'products') b
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.products'),
inc AS (SELECT p.* FROM parsed p, m WHERE m.m IS NULL OR p.updated_at IS NULL OR p.updated_at >= m.m),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, payload DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM inc WHERE product_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM inc WHERE product_id IS NULL
),
checked AS (SELECT *, CASE WHEN COALESCE(product_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(unit_price IS NULL OR unit_price <= 0, true) THEN 1 ELSE 0 END AS n_failed FROM latest)
SELECT 'products' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n_failed = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n_failed > 0) AS rejected_rows, CAST(COALESCE(SUM(n_failed), 0) AS BIGINT) AS violations FROM checked)
UNION ALL
SELECT * FROM (WITH
parsed AS (
  SELECT
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.order_id') END), ' '), '') AS order_id,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.customer_id') END), ' '), '') AS customer_id,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.product_id') END), ' '), '') AS product_id,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.order_ts') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.order_ts') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS order_ts,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.quantity') END), ' '), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.quantity') END), ' '), '') AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.unit_price') END), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.unit_price') END), ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS unit_price,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.discount_amount') END), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.discount_amount') END), ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS discount_amount,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.order_status') END), ' '), '') AS order_status,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
    CAST(CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.order_ts') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.order_ts') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS order_date,
    source_system,
    source_file,
    timezone('UTC', ingestion_ts) AS ingestion_ts,
    batch_id,
    payload
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM bronze_log WHERE entity = 'orders') b
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.orders'),
inc AS (SELECT p.* FROM parsed p, m WHERE m.m IS NULL OR p.updated_at IS NULL OR p.updated_at >= m.m),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, payload DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM inc WHERE order_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM inc WHERE order_id IS NULL
),
checked AS (SELECT *, CASE WHEN COALESCE(order_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(customer_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(quantity IS NULL OR quantity <= 0, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(order_ts IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(unit_price IS NULL OR unit_price <= 0 OR discount_amount IS NULL OR discount_amount < 0, true) THEN 1 ELSE 0 END AS n_failed FROM latest)
SELECT 'orders' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n_failed = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n_failed > 0) AS rejected_rows, CAST(COALESCE(SUM(n_failed), 0) AS BIGINT) AS violations FROM checked)
UNION ALL
SELECT * FROM (WITH
parsed AS (
  SELECT
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_id') END), ' '), '') AS transaction_id,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.order_id') END), ' '), '') AS order_id,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_ts') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_ts') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS transaction_ts,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.payment_method') END), ' '), '') AS payment_method,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.payment_status') END), ' '), '') AS payment_status,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.amount') END), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.amount') END), ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS amount,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.currency') END), ' '), '') AS currency,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
    CAST(CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_ts') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_ts') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS transaction_date,
    source_system,
    source_file,
    timezone('UTC', ingestion_ts) AS ingestion_ts,
    batch_id,
    payload
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM bronze_log WHERE entity = 'transactions') b
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.transactions'),
inc AS (SELECT p.* FROM parsed p, m WHERE m.m IS NULL OR p.updated_at IS NULL OR p.updated_at >= m.m),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, payload DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM inc WHERE transaction_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM inc WHERE transaction_id IS NULL
),
checked AS (SELECT *, CASE WHEN COALESCE(transaction_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(order_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(transaction_ts IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(amount IS NULL OR amount <= 0, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(currency IS NULL OR currency <> 'BRL', true) THEN 1 ELSE 0 END AS n_failed FROM latest)
SELECT 'transactions' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n_failed = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n_failed > 0) AS rejected_rows, CAST(COALESCE(SUM(n_failed), 0) AS BIGINT) AS violations FROM checked)
UNION ALL
SELECT * FROM (WITH
parsed AS (
  SELECT
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.event_id') END), ' '), '') AS event_id,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.customer_id') END), ' '), '') AS customer_id,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.session_id') END), ' '), '') AS session_id,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.event_ts') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.event_ts') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS event_ts,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.event_type') END), ' '), '') AS event_type,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.product_id') END), ' '), '') AS product_id,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.device_type') END), ' '), '') AS device_type,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
    CAST(CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.event_ts') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.event_ts') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS event_date,
    source_system,
    source_file,
    timezone('UTC', ingestion_ts) AS ingestion_ts,
    batch_id,
    payload
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM bronze_log WHERE entity = 'events') b
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.events'),
inc AS (SELECT p.* FROM parsed p, m WHERE m.m IS NULL OR p.updated_at IS NULL OR p.updated_at >= m.m),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, payload DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM inc WHERE event_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM inc WHERE event_id IS NULL
),
checked AS (SELECT *, CASE WHEN COALESCE(event_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(session_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(event_ts IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END AS n_failed FROM latest)
SELECT 'events' AS entity, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE n_failed = 0) AS accepted_rows, COUNT(*) FILTER (WHERE n_failed > 0) AS rejected_rows, CAST(COALESCE(SUM(n_failed), 0) AS BIGINT) AS violations FROM checked)
