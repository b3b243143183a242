WITH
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
accepted AS (SELECT * FROM latest WHERE (CASE WHEN COALESCE(product_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(unit_price IS NULL OR unit_price <= 0, true) THEN 1 ELSE 0 END) = 0),
u AS (
  SELECT product_id, sku, product_name, category, unit_price, is_active, updated_at, source_system, source_file, ingestion_ts, batch_id, 1 AS incoming FROM accepted
  UNION ALL SELECT product_id, sku, product_name, category, unit_price, is_active, timezone('UTC', updated_at) AS updated_at, source_system, source_file, timezone('UTC', ingestion_ts) AS ingestion_ts, batch_id, 0 FROM product_state
)
SELECT product_id, sku, product_name, category, unit_price, is_active, updated_at, source_system, source_file, ingestion_ts, batch_id FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, incoming DESC) AS rn FROM u) WHERE rn = 1
