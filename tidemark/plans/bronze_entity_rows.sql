SELECT * FROM bronze_log WHERE entity = 'orders'
