SELECT 'silver_customers' AS table_name, count(DISTINCT coalesce(customer_id, '<null>')) AS row_count FROM customer_rows
UNION ALL SELECT 'silver_products', count(DISTINCT coalesce(product_id, '<null>')) FROM product_rows
UNION ALL SELECT 'silver_orders', count(DISTINCT coalesce(order_id, '<null>')) FROM order_rows
