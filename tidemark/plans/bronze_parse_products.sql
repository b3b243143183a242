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
  ingestion_ts,
  batch_id,
  payload
FROM (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM bronze_log WHERE entity = 'products'
) b
