WITH k AS (
  SELECT customer_id, MAX(order_ts) AS last_ts, COUNT(DISTINCT order_id) AS frequency,
         CAST(SUM(quantity * unit_price - discount_amount) AS DECIMAL(35,2)) AS monetary
  FROM order_state
  WHERE order_status IS NOT NULL AND order_status <> 'cancelled'
  GROUP BY customer_id
)
SELECT customer_id, CAST(timezone('UTC', last_ts) AS DATE) AS last_order_date,
       CAST(DATE '2026-01-01' - CAST(timezone('UTC', last_ts) AS DATE) AS INTEGER) AS recency_days,
       frequency, monetary
FROM k
