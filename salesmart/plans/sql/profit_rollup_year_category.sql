-- over: gold
SELECT (grouping(year) + grouping(category))::INTEGER AS level, year, category,
       round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit, count(order_id) AS orders
FROM gold_orders GROUP BY ROLLUP (year, category)
