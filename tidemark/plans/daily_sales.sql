WITH fact AS (
  SELECT o.order_id, o.customer_id, o.quantity,
         CAST(timezone('UTC', o.order_ts) AS DATE) AS order_date,
         o.quantity * o.unit_price AS gross_amount,
         o.quantity * o.unit_price - o.discount_amount AS net_amount,
         c.state, p.category
  FROM order_state o
  LEFT JOIN customer_state c ON c.customer_id = o.customer_id
  LEFT JOIN product_state p ON p.product_id = o.product_id
)
SELECT order_date, state, category,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       CAST(SUM(gross_amount) AS DECIMAL(34,2)) AS gross_revenue,
       CAST(SUM(net_amount) AS DECIMAL(35,2)) AS net_revenue
FROM fact
GROUP BY order_date, state, category
