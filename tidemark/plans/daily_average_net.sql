SELECT CAST(timezone('UTC', order_ts) AS DATE) AS order_date,
       COUNT(*) AS orders,
       AVG(CAST(quantity * unit_price - discount_amount AS DOUBLE)) AS avg_net_amount
FROM order_state
GROUP BY 1
ORDER BY 1
