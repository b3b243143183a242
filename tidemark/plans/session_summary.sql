WITH k AS (
  SELECT session_id, customer_id, event_ts,
         ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY event_ts, customer_id) AS rn
  FROM event_state WHERE customer_id IS NOT NULL
)
SELECT e.session_id,
       (SELECT k.customer_id FROM k WHERE k.session_id = e.session_id AND k.rn = 1) AS customer_id,
       MIN(e.event_ts) AS first_event_ts, MAX(e.event_ts) AS last_event_ts, COUNT(*) AS events,
       CAST(floor((epoch_us(MAX(e.event_ts)) - epoch_us(MIN(e.event_ts))) / 1000000) AS BIGINT) AS duration_seconds,
       bool_or(COALESCE(e.event_type = 'purchase', false)) AS purchased
FROM event_state e
GROUP BY e.session_id
