WITH t AS (
  SELECT DISTINCT NULLIF(trim(order_id, ' '), '') AS order_id,
         CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
         NULLIF(trim(order_status, ' '), '') AS order_status
  FROM shop_orders
), v AS (
  SELECT order_id, order_status AS from_status,
         LEAD(order_status) OVER (PARTITION BY order_id ORDER BY updated_at, order_status) AS to_status
  FROM t WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND order_status IS NOT NULL
)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders
FROM v WHERE to_status IS NOT NULL GROUP BY 1, 2
