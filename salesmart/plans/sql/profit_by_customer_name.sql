-- over: gold
SELECT customer_name, round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit
FROM gold_orders GROUP BY customer_name ORDER BY total_profit DESC NULLS LAST
