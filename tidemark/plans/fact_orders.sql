SELECT o.order_id, o.customer_id, o.product_id, o.order_ts,
       CAST(timezone('UTC', o.order_ts) AS DATE) AS order_date,
       o.quantity,
       CAST(o.quantity * o.unit_price AS DECIMAL(23,2)) AS gross_amount,
       o.discount_amount,
       CAST(o.quantity * o.unit_price - o.discount_amount AS DECIMAL(24,2)) AS net_amount,
       o.order_status, c.city, c.state, p.category, p.product_name
FROM order_state o
LEFT JOIN customer_state c ON c.customer_id = o.customer_id
LEFT JOIN product_state p ON p.product_id = o.product_id
