-- over: gold
SELECT country, round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit,
       count(order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM gold_orders GROUP BY country
