SELECT p.transaction_id, p.order_id, p.payment_status, p.amount
FROM payment_state p
WHERE NOT EXISTS (SELECT 1 FROM order_state o WHERE o.order_id = p.order_id)
