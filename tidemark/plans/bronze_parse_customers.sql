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
  ingestion_ts,
  batch_id,
  payload
FROM (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM bronze_log WHERE entity = 'customers'
) b
