SELECT payment_method,
       CAST(date_trunc('month', CAST(timezone('UTC', transaction_ts) AS DATE)) AS DATE) AS payment_month,
       COUNT(*) AS transactions,
       CAST(COALESCE(SUM(CASE WHEN payment_status = 'captured' THEN amount END), 0) AS DECIMAL(22,2)) AS captured_amount,
       CAST(COALESCE(SUM(CASE WHEN payment_status = 'refunded' THEN amount END), 0) AS DECIMAL(22,2)) AS refunded_amount,
       CASE WHEN COALESCE(SUM(CASE WHEN payment_status = 'captured' THEN amount END), 0) > 0
            THEN CAST(COALESCE(SUM(CASE WHEN payment_status = 'refunded' THEN amount END), 0) AS DOUBLE)
                 / CAST(SUM(CASE WHEN payment_status = 'captured' THEN amount END) AS DOUBLE) END AS refund_rate
FROM payment_state
GROUP BY 1, 2
