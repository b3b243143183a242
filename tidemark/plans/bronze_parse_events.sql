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
  ingestion_ts,
  batch_id,
  payload
FROM (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM bronze_log WHERE entity = 'events'
) b
