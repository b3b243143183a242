WITH o AS (
  SELECT customer_id, order_ts,
         LAG(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS prev_ts
  FROM order_state
  WHERE order_status IS NOT NULL AND order_status <> 'cancelled' AND customer_id IS NOT NULL
)
SELECT customer_id, COUNT(*) AS orders, MIN(order_ts) AS first_order_ts, MAX(order_ts) AS last_order_ts,
       AVG((epoch_us(order_ts) - epoch_us(prev_ts)) / 86400000000.0) AS avg_days_between
FROM o GROUP BY customer_id HAVING COUNT(*) >= 2
