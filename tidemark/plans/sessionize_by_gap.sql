WITH e AS (
  SELECT customer_id, event_ts,
         LAG(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) AS prev_ts
  FROM event_state WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
), s AS (
  SELECT customer_id, event_ts,
         SUM(CASE WHEN prev_ts IS NULL OR event_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY customer_id ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM e
)
SELECT customer_id, MIN(event_ts) AS session_start, MAX(event_ts) AS session_end, COUNT(*) AS events
FROM s GROUP BY customer_id, n
