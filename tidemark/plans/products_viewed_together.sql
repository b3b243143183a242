WITH views AS (
SELECT DISTINCT session_id, product_id FROM event_state WHERE event_type = 'product_view' AND product_id IS NOT NULL
), pairs AS (
SELECT a.product_id, b.product_id AS related_product_id, COUNT(*) AS sessions_together
FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS position, related_product_id, sessions_together
FROM pairs WINDOW w AS (PARTITION BY product_id ORDER BY sessions_together DESC, related_product_id) QUALIFY position <= 10
