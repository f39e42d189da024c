SELECT 'bronze_orders' AS table_name, count(*) AS row_count FROM order_rows
UNION ALL SELECT 'bronze_products', count(*) FROM product_rows
UNION ALL SELECT 'bronze_customers', count(*) FROM customer_rows
