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
), l AS (
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, customer_id DESC NULLS LAST, email DESC NULLS LAST, full_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn FROM t WHERE customer_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM t WHERE customer_id IS NULL
)
SELECT * FROM l WHERE NOT (COALESCE(customer_id IS NULL, true) OR COALESCE(email IS NULL, true) OR COALESCE(created_at IS NULL OR updated_at IS NULL, true))
