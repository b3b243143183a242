WITH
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
SELECT 'silver.orders' AS mark_key, COALESCE((SELECT MAX(updated_at) FROM checked WHERE n_failed = 0), (SELECT m FROM m)) AS mark_ts
