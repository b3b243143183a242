WITH fact AS (
  SELECT o.order_id, o.customer_id, o.order_status, CAST(timezone('UTC', o.order_ts) AS DATE) AS order_date,
         c.city, c.state, p.category
  FROM order_state o
  LEFT JOIN customer_state c ON c.customer_id = o.customer_id
  LEFT JOIN product_state p ON p.product_id = o.product_id
)
SELECT 'fact_orders' AS table_name, COUNT(*) AS rows FROM fact
UNION ALL SELECT 'daily_sales', COUNT(*) FROM (SELECT DISTINCT order_date, state, category FROM fact)
UNION ALL SELECT 'customer_lifetime_value', COUNT(*) FROM (
  SELECT DISTINCT customer_id, city, state FROM fact WHERE order_status IS NOT NULL AND order_status <> 'cancelled')
UNION ALL SELECT 'payment_metrics', COUNT(*) FROM (
  SELECT DISTINCT CAST(timezone('UTC', o.order_ts) AS DATE), p.payment_method, p.payment_status
  FROM payment_state p LEFT JOIN order_state o ON o.order_id = p.order_id)
UNION ALL SELECT 'funnel_metrics', COUNT(*) FROM (
  SELECT DISTINCT CAST(timezone('UTC', event_ts) AS DATE), event_type, device_type FROM event_state)
