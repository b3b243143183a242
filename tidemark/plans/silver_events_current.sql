WITH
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
accepted AS (SELECT * FROM latest WHERE (CASE WHEN COALESCE(event_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(session_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(event_ts IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END) = 0),
u AS (
  SELECT event_id, customer_id, session_id, event_ts, event_type, product_id, device_type, updated_at, event_date, source_system, source_file, ingestion_ts, batch_id, 1 AS incoming FROM accepted
  UNION ALL SELECT event_id, customer_id, session_id, timezone('UTC', event_ts) AS event_ts, event_type, product_id, device_type, timezone('UTC', updated_at) AS updated_at, event_date, source_system, source_file, timezone('UTC', ingestion_ts) AS ingestion_ts, batch_id, 0 FROM event_state
)
SELECT event_id, customer_id, session_id, event_ts, event_type, product_id, device_type, updated_at, event_date, source_system, source_file, ingestion_ts, batch_id FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, incoming DESC) AS rn FROM u) WHERE rn = 1
