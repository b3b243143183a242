WITH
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
accepted AS (SELECT * FROM latest WHERE (CASE WHEN COALESCE(customer_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(email IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(created_at IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END) = 0),
u AS (
  SELECT customer_id, email, full_name, city, state, created_at, updated_at, source_system, source_file, ingestion_ts, batch_id, 1 AS incoming FROM accepted
  UNION ALL SELECT customer_id, email, full_name, city, state, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at, source_system, source_file, timezone('UTC', ingestion_ts) AS ingestion_ts, batch_id, 0 FROM customer_state
)
SELECT customer_id, email, full_name, city, state, created_at, updated_at, source_system, source_file, ingestion_ts, batch_id FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, incoming DESC) AS rn FROM u) WHERE rn = 1
