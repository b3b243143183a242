SELECT p.transaction_id, p.order_id, p.payment_method, p.payment_status, p.amount,
       CAST(timezone('UTC', o.order_ts) AS DATE) AS order_date
FROM payment_state p
LEFT JOIN order_state o ON o.order_id = p.order_id
