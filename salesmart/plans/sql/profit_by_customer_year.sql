-- over: gold
SELECT customer_id, customer_name, year, round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit
FROM gold_orders GROUP BY customer_id, customer_name, year ORDER BY customer_name NULLS FIRST, year NULLS FIRST
