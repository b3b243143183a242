WITH p AS (
  SELECT o.product_id, CAST(SUM(o.quantity) AS BIGINT) AS units,
         CAST(SUM(o.quantity * o.unit_price - o.discount_amount) AS DECIMAL(35,2)) AS net_revenue
  FROM order_state o
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled' AND o.product_id IS NOT NULL
  GROUP BY o.product_id
), r AS (
  SELECT ps.category, p.product_id, p.units, p.net_revenue,
         ROW_NUMBER() OVER (PARTITION BY ps.category ORDER BY p.units DESC, p.product_id ASC) AS product_rank
  FROM p LEFT JOIN product_state ps ON ps.product_id = p.product_id
)
SELECT category, CAST(product_rank AS INTEGER) AS product_rank, product_id, units, net_revenue
FROM r WHERE product_rank <= 10
