-- over: gold
SELECT grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category, country, category,
       round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit, count(order_id) AS orders
FROM gold_orders GROUP BY CUBE (country, category)
