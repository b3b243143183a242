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
), v AS (
SELECT * FROM t
WHERE customer_id IS NOT NULL AND email IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, updated_at ORDER BY source_file DESC NULLS LAST, email DESC, full_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, created_at DESC) = 1
), s AS (
SELECT *, ROW_NUMBER() OVER w = 1
  OR (lag(email) OVER w, lag(full_name) OVER w, lag(city) OVER w, lag(state) OVER w) IS DISTINCT FROM (email, full_name, city, state) AS starts
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, email, full_name, city, state, updated_at AS valid_from,
  lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM s WHERE starts WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
