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
), l AS (
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, event_id DESC NULLS LAST, customer_id DESC NULLS LAST, session_id DESC NULLS LAST, event_ts DESC NULLS LAST, event_type DESC NULLS LAST, product_id DESC NULLS LAST, device_type DESC NULLS LAST, updated_at DESC NULLS LAST, event_date DESC NULLS LAST) AS rn FROM t WHERE event_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM t WHERE event_id IS NULL
)
SELECT * FROM l WHERE NOT (COALESCE(event_id IS NULL, true) OR COALESCE(session_id IS NULL, true) OR COALESCE(event_ts IS NULL OR updated_at IS NULL, true))
