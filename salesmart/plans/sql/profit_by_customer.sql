-- over: gold
SELECT customer_id, customer_name, round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit
FROM gold_orders GROUP BY customer_id, customer_name ORDER BY total_profit DESC NULLS LAST
