SELECT order_id,
       CAST(quantity * unit_price AS DECIMAL(23,2)) AS gross_amount,
       CAST(quantity * unit_price - discount_amount AS DECIMAL(24,2)) AS net_amount
FROM order_state
