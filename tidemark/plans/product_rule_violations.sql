WITH t AS (
SELECT
  NULLIF(trim(product_id, ' '), '') AS product_id,
  NULLIF(trim(sku, ' '), '') AS sku,
  NULLIF(trim(product_name, ' '), '') AS product_name,
  NULLIF(trim(category, ' '), '') AS category,
  CASE WHEN regexp_full_match(NULLIF(trim(unit_price, ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim(unit_price, ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS unit_price,
  CASE WHEN lower(NULLIF(trim(is_active, ' '), '')) IN ('true','t','yes','y','1') THEN true WHEN lower(NULLIF(trim(is_active, ' '), '')) IN ('false','f','no','n','0') THEN false END AS is_active,
  CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
  source_file AS source_file
FROM shop_products
)
SELECT DISTINCT t.*, 'missing_product_id' AS rejection_reason FROM t WHERE COALESCE(product_id IS NULL, true)
UNION ALL
SELECT DISTINCT t.*, 'invalid_unit_price' AS rejection_reason FROM t WHERE COALESCE(unit_price IS NULL OR unit_price <= 0, true)
