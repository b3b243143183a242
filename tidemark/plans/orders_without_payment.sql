SELECT o.order_id, o.customer_id, o.order_date, o.order_status
FROM order_state o
WHERE NOT EXISTS (SELECT 1 FROM payment_state p WHERE p.order_id = o.order_id)
