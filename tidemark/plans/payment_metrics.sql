SELECT CAST(timezone('UTC', o.order_ts) AS DATE) AS order_date,
       p.payment_method, p.payment_status,
       COUNT(DISTINCT p.transaction_id) AS transactions,
       CAST(SUM(p.amount) AS DECIMAL(23,2)) AS amount
FROM payment_state p
LEFT JOIN order_state o ON o.order_id = p.order_id
GROUP BY 1, 2, 3
