-- over: gold
, gold_profit AS (
    SELECT year(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(order_date, '%d/%m/%Y') END) AS order_year, customer_name, category, sub_category
    FROM gold_orders GROUP BY ALL
)
SELECT 'gold_orders' AS table_name, count(*) AS row_count FROM gold_orders
UNION ALL SELECT 'gold_profit', count(*) FROM gold_profit
UNION ALL SELECT 'gold_profit_by_year', count(DISTINCT coalesce(year::VARCHAR, '<null>')) FROM gold_orders
UNION ALL SELECT 'gold_profit_by_year_category', count(*) FROM (SELECT DISTINCT year, category FROM gold_orders)
UNION ALL SELECT 'gold_profit_by_customer', count(*) FROM (SELECT DISTINCT customer_id, customer_name FROM gold_orders)
UNION ALL SELECT 'gold_profit_by_customer_year', count(*) FROM (SELECT DISTINCT customer_id, customer_name, year FROM gold_orders)
UNION ALL SELECT 'bronze_orders', count(*) FROM order_rows
UNION ALL SELECT 'bronze_products', count(*) FROM product_rows
UNION ALL SELECT 'bronze_customers', count(*) FROM customer_rows
UNION ALL SELECT 'silver_customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver_orders', count(*) FROM silver_orders
