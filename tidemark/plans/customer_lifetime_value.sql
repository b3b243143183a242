SELECT o.customer_id, c.city, c.state,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(o.quantity * o.unit_price - o.discount_amount) AS DECIMAL(35,2)) AS lifetime_value,
       MAX(o.order_ts) AS last_order_ts
FROM order_state o
LEFT JOIN customer_state c ON c.customer_id = o.customer_id
WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled'
GROUP BY o.customer_id, c.city, c.state
