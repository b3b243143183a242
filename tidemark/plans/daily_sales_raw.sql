WITH
o_t AS (
  SELECT
    NULLIF(trim(order_id, ' '), '') AS order_id,
    NULLIF(trim(customer_id, ' '), '') AS customer_id,
    NULLIF(trim(product_id, ' '), '') AS product_id,
    CASE WHEN regexp_full_match(NULLIF(trim(order_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(order_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS order_ts,
    CASE WHEN regexp_full_match(NULLIF(trim(quantity, ' '), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(trim(quantity, ' '), '') AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(NULLIF(trim(unit_price, ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim(unit_price, ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS unit_price,
    CASE WHEN regexp_full_match(NULLIF(trim(discount_amount, ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(trim(discount_amount, ' '), '') AS DOUBLE) AS DECIMAL(12,2)) END AS discount_amount,
    NULLIF(trim(order_status, ' '), '') AS order_status,
    CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
    CAST(CASE WHEN regexp_full_match(NULLIF(trim(order_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(order_ts, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS DATE) AS order_date,
    source_file AS source_file
  FROM shop_orders
),
o_l AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_ts DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST, order_status DESC NULLS LAST, updated_at DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM o_t WHERE order_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM o_t WHERE order_id IS NULL
),
o AS (SELECT * FROM o_l WHERE (CASE WHEN COALESCE(order_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(customer_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(quantity IS NULL OR quantity <= 0, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(order_ts IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(unit_price IS NULL OR unit_price <= 0 OR discount_amount IS NULL OR discount_amount < 0, true) THEN 1 ELSE 0 END) = 0),
c_t AS (
  SELECT
    NULLIF(trim(customer_id, ' '), '') AS customer_id,
    NULLIF(trim(email, ' '), '') AS email,
    NULLIF(trim(full_name, ' '), '') AS full_name,
    NULLIF(trim(city, ' '), '') AS city,
    NULLIF(trim(state, ' '), '') AS state,
    CASE WHEN regexp_full_match(NULLIF(trim(created_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(created_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS created_at,
    CASE WHEN regexp_full_match(NULLIF(trim(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(NULLIF(trim(updated_at, ' '), ''), ' ', 'T') AS TIMESTAMP) END AS updated_at,
    NULLIF(trim(source_file, ' '), '') AS source_file
  FROM shop_customers
),
c_l AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, customer_id DESC NULLS LAST, email DESC NULLS LAST, full_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn FROM c_t WHERE customer_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM c_t WHERE customer_id IS NULL
),
c AS (SELECT * FROM c_l WHERE (CASE WHEN COALESCE(customer_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(email IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(created_at IS NULL OR updated_at IS NULL, true) THEN 1 ELSE 0 END) = 0),
p_t AS (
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
),
p_l AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST, product_id DESC NULLS LAST, sku DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST, is_active DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn FROM p_t WHERE product_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM p_t WHERE product_id IS NULL
),
p AS (SELECT * FROM p_l WHERE (CASE WHEN COALESCE(product_id IS NULL, true) THEN 1 ELSE 0 END + CASE WHEN COALESCE(unit_price IS NULL OR unit_price <= 0, true) THEN 1 ELSE 0 END) = 0)
SELECT CAST(o.order_ts AS DATE) AS order_date, c.state, p.category,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.customer_id) AS customers,
       CAST(SUM(o.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(o.quantity * o.unit_price) AS DECIMAL(34,2)) AS gross_revenue,
       CAST(SUM(o.quantity * o.unit_price - o.discount_amount) AS DECIMAL(35,2)) AS net_revenue
FROM o LEFT JOIN c ON c.customer_id = o.customer_id LEFT JOIN p ON p.product_id = o.product_id
GROUP BY 1, 2, 3
