WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', CAST(timezone('UTC', order_ts) AS DATE)) AS m
  FROM order_state
  WHERE order_status IS NOT NULL AND order_status <> 'cancelled' AND customer_id IS NOT NULL
), c AS (
  SELECT customer_id, MIN(m) AS cohort_month FROM a GROUP BY customer_id
), s AS (
  SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month
)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST((year(a.m) * 12 + month(a.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
       s.cohort_size,
       COUNT(*) AS active_customers,
       COUNT(*) / s.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
