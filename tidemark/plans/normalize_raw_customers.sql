SELECT NULLIF(trim(customer_id, ' '), '') AS customer_id, NULLIF(trim(email, ' '), '') AS email,
       NULLIF(trim(full_name, ' '), '') AS full_name, NULLIF(trim(city, ' '), '') AS city,
       NULLIF(trim(state, ' '), '') AS state, NULLIF(trim(created_at, ' '), '') AS created_at,
       NULLIF(trim(updated_at, ' '), '') AS updated_at, NULLIF(trim(source_file, ' '), '') AS source_file
FROM shop_customers
