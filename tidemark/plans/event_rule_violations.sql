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
)
SELECT DISTINCT t.*, 'missing_event_id' AS rejection_reason FROM t WHERE COALESCE(event_id IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'missing_session_id' AS rejection_reason FROM t WHERE COALESCE(session_id IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'invalid_event_ts' AS rejection_reason FROM t WHERE COALESCE(event_ts IS NULL OR updated_at IS NULL, true)
