WITH f(entity, source_file) AS (
  SELECT 'customers', source_file FROM shop_customers
  UNION ALL SELECT 'products', source_file FROM shop_products
  UNION ALL SELECT 'orders', source_file FROM shop_orders
  UNION ALL SELECT 'transactions', source_file FROM shop_payments
  UNION ALL SELECT 'events', source_file FROM shop_events
)
SELECT entity, source_file,
       TRY_CAST(regexp_extract(source_file, 'batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS batch_date,
       contains(source_file, '/reprocess/') AS reprocessed,
       COUNT(*) AS rows
FROM f GROUP BY entity, source_file
