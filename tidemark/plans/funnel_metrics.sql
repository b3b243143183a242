SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, event_type, device_type,
       COUNT(*) AS events, COUNT(DISTINCT session_id) AS sessions
FROM event_state
GROUP BY 1, 2, 3
