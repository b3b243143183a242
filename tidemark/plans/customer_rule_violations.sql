WITH t AS (
SELECT
  NULLIF(trim(customer_id, ' '), '') AS customer_id,
  NULLIF(trim(email, ' '), '') AS email,
  NULLIF(trim(full_name, ' '), '') AS full_name,
  NULLIF(trim(city, ' '), '') AS city,
  NULLIF(trim(state, ' '), '') AS state,
  CASE WHEN regexp_full_match(NULLIF(trim(created_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(created_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS created_at,
  CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
  NULLIF(trim(source_file, ' '), '') AS source_file
FROM shop_customers
)
SELECT DISTINCT t.*, 'missing_customer_id' AS rejection_reason FROM t WHERE COALESCE(customer_id IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'missing_email' AS rejection_reason FROM t WHERE COALESCE(email IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'invalid_customer_timestamp' AS rejection_reason FROM t WHERE COALESCE(created_at IS NULL OR updated_at IS NULL, true)
