WITH t AS (
SELECT
  NULLIF(trim(transaction_id, ' '), '') AS transaction_id,
  NULLIF(trim(order_id, ' '), '') AS order_id,
  CASE WHEN regexp_full_match(NULLIF(trim(transaction_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(transaction_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS transaction_ts,
  NULLIF(trim(payment_method, ' '), '') AS payment_method,
  NULLIF(trim(payment_status, ' '), '') AS payment_status,
  CASE WHEN regexp_full_match(NULLIF(trim(amount, ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim(amount, ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS amount,
  NULLIF(trim(currency, ' '), '') AS currency,
  CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
  CAST(CASE WHEN regexp_full_match(NULLIF(trim(transaction_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(transaction_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS transaction_date,
  source_file AS source_file
FROM shop_payments
)
SELECT DISTINCT t.*, 'missing_transaction_id' AS rejection_reason FROM t WHERE COALESCE(transaction_id IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'missing_order_id' AS rejection_reason FROM t WHERE COALESCE(order_id IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'invalid_transaction_ts' AS rejection_reason FROM t WHERE COALESCE(transaction_ts IS NULL OR updated_at IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'invalid_transaction_amount' AS rejection_reason FROM t WHERE COALESCE(amount IS NULL OR amount <= 0, true)
UNION ALL
SELECT DISTINCT t.*, 'invalid_currency' AS rejection_reason FROM t WHERE COALESCE(currency IS NULL OR currency <> 'BRL', true)
