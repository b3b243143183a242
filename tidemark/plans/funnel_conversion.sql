WITH s AS (
  SELECT session_id, CAST(timezone('UTC', MIN(event_ts)) AS DATE) AS session_date FROM event_state GROUP BY session_id
), t1 AS (
  SELECT session_id, MIN(event_ts) AS t FROM event_state WHERE event_type = 'product_view' GROUP BY session_id
), t2 AS (
  SELECT e.session_id, MIN(e.event_ts) AS t FROM event_state e JOIN t1 USING (session_id)
  WHERE e.event_type = 'add_to_cart' AND e.event_ts >= t1.t GROUP BY e.session_id
), t3 AS (
  SELECT e.session_id, MIN(e.event_ts) AS t FROM event_state e JOIN t2 USING (session_id)
  WHERE e.event_type = 'checkout_started' AND e.event_ts >= t2.t GROUP BY e.session_id
), t4 AS (
  SELECT e.session_id, MIN(e.event_ts) AS t FROM event_state e JOIN t3 USING (session_id)
  WHERE e.event_type = 'purchase' AND e.event_ts >= t3.t GROUP BY e.session_id
)
SELECT s.session_date, COUNT(*) AS sessions, COUNT(t1.t) AS viewed, COUNT(t2.t) AS carted,
       COUNT(t3.t) AS checked_out, COUNT(t4.t) AS purchased,
       COUNT(t4.t) / COUNT(*) AS conversion
FROM s
LEFT JOIN t1 USING (session_id) LEFT JOIN t2 USING (session_id)
LEFT JOIN t3 USING (session_id) LEFT JOIN t4 USING (session_id)
GROUP BY s.session_date
