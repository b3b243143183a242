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
), l AS (
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, transaction_id DESC NULLS LAST, order_id DESC NULLS LAST, transaction_ts DESC NULLS LAST, payment_method DESC NULLS LAST, payment_status DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, updated_at DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn FROM t WHERE transaction_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM t WHERE transaction_id IS NULL
)
SELECT * FROM l WHERE NOT (COALESCE(transaction_id IS NULL, true) OR COALESCE(order_id IS NULL, true) OR COALESCE(transaction_ts IS NULL OR updated_at IS NULL, true) OR COALESCE(amount IS NULL OR amount <= 0, true) OR COALESCE(currency IS NULL OR currency <> 'BRL', true))
