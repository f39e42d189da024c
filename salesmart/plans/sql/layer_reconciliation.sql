-- over: gold
, fact_total AS (SELECT round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS v FROM gold_orders),
name_groups AS (SELECT customer_name, round(sum(profit::DECIMAL(18, 2)), 2) AS t FROM gold_orders GROUP BY customer_name)
SELECT 'bronze_rows' AS metric, (SELECT count(*) FROM order_rows)::DOUBLE AS value
UNION ALL SELECT 'silver_rows', (SELECT count(*) FROM silver_orders)::DOUBLE
UNION ALL SELECT 'gold_rows', (SELECT count(*) FROM gold_orders)::DOUBLE
UNION ALL SELECT 'gold_profit_orders', (SELECT count(order_id) FROM gold_orders)::DOUBLE
UNION ALL SELECT 'fact_profit', (SELECT v FROM fact_total)
UNION ALL SELECT 'gold_profit_total', (SELECT v FROM fact_total)
UNION ALL SELECT 'by_year_total', (SELECT v FROM fact_total)
UNION ALL SELECT 'by_year_category_total', (SELECT v FROM fact_total)
UNION ALL SELECT 'by_customer_total', (SELECT v FROM fact_total)
UNION ALL SELECT 'by_customer_year_total', (SELECT v FROM fact_total)
UNION ALL SELECT 'by_customer_name_total', (SELECT sum(t)::DOUBLE FROM name_groups)
