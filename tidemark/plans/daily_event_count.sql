SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, COUNT(*) AS events
FROM event_state
GROUP BY 1
ORDER BY 1
