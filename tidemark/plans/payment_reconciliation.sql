WITH p AS (
  SELECT order_id, COUNT(*) AS payments,
         SUM(CASE WHEN payment_status = 'captured' THEN amount END) AS captured,
         SUM(CASE WHEN payment_status = 'refunded' THEN amount END) AS refunded
  FROM payment_state GROUP BY order_id
)
SELECT o.order_id,
       CAST(o.quantity * o.unit_price - o.discount_amount AS DECIMAL(24,2)) AS net_amount,
       COALESCE(p.payments, 0) AS payments,
       CAST(COALESCE(p.captured, 0) AS DECIMAL(22,2)) AS captured_amount,
       CAST(COALESCE(p.refunded, 0) AS DECIMAL(22,2)) AS refunded_amount,
       CAST(COALESCE(p.captured, 0) - COALESCE(p.refunded, 0)
            - (o.quantity * o.unit_price - o.discount_amount) AS DECIMAL(25,2)) AS balance
FROM order_state o LEFT JOIN p ON p.order_id = o.order_id
