WITH d AS (
SELECT 'customers' AS entity,
  CAST(TRY_CAST(regexp_extract(NULLIF(trim(source_file, ' '), ''), 'batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) - CAST(CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS INTEGER) AS delay_days
FROM shop_customers
UNION ALL
SELECT 'products' AS entity,
  CAST(TRY_CAST(regexp_extract(source_file, 'batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) - CAST(CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS INTEGER) AS delay_days
FROM shop_products
UNION ALL
SELECT 'orders' AS entity,
  CAST(TRY_CAST(regexp_extract(source_file, 'batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) - CAST(CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS INTEGER) AS delay_days
FROM shop_orders
UNION ALL
SELECT 'transactions' AS entity,
  CAST(TRY_CAST(regexp_extract(source_file, 'batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) - CAST(CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS INTEGER) AS delay_days
FROM shop_payments
UNION ALL
SELECT 'events' AS entity,
  CAST(TRY_CAST(regexp_extract(source_file, 'batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) - CAST(CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS INTEGER) AS delay_days
FROM shop_events
)
SELECT entity, delay_days, COUNT(*) AS rows FROM d WHERE delay_days IS NOT NULL GROUP BY 1, 2
