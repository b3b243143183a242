WITH
parsed AS (
  SELECT
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_id') END), ' '), '') AS transaction_id,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.order_id') END), ' '), '') AS order_id,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_ts') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_ts') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS transaction_ts,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.payment_method') END), ' '), '') AS payment_method,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.payment_status') END), ' '), '') AS payment_status,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.amount') END), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.amount') END), ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS amount,
    NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.currency') END), ' '), '') AS currency,
    CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.updated_at') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
    CAST(CASE WHEN regexp_full_match(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_ts') END), ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim((CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.transaction_ts') END), ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS transaction_date,
    source_system,
    source_file,
    timezone('UTC', ingestion_ts) AS ingestion_ts,
    batch_id,
    payload
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM bronze_log WHERE entity = 'transactions') b
),
m AS (SELECT timezone('UTC', MAX(mark_ts)) AS m FROM load_marks WHERE mark_key = 'silver.transactions'),
inc AS (SELECT p.* FROM parsed p, m WHERE m.m IS NULL OR p.updated_at IS NULL OR p.updated_at >= m.m),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, payload DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM inc WHERE transaction_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM inc WHERE transaction_id IS NULL
),
accepted AS (SELECT * FROM latest WHERE (CASE WHEN COALESCE(transaction_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(order_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(transaction_ts IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(amount IS NULL OR amount <= 0, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(currency IS NULL OR currency <> 'BRL', true) THEN 1 ELSE 0 END) = 0),
u AS (
  SELECT transaction_id, order_id, transaction_ts, payment_method, payment_status, amount, currency, updated_at, transaction_date, source_system, source_file, ingestion_ts, batch_id, 1 AS incoming FROM accepted
  UNION ALL SELECT transaction_id, order_id, timezone('UTC', transaction_ts) AS transaction_ts, payment_method, payment_status, amount, currency, timezone('UTC', updated_at) AS updated_at, transaction_date, source_system, source_file, timezone('UTC', ingestion_ts) AS ingestion_ts, batch_id, 0 FROM payment_state
)
SELECT transaction_id, order_id, transaction_ts, payment_method, payment_status, amount, currency, updated_at, transaction_date, source_system, source_file, ingestion_ts, batch_id FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, ingestion_ts DESC NULLS LAST, incoming DESC) AS rn FROM u) WHERE rn = 1
