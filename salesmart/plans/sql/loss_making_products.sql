-- over: gold
SELECT product_id, max(category) AS category, max(sub_category) AS sub_category, count(*) AS orders,
       round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit
FROM gold_orders WHERE product_id IS NOT NULL
GROUP BY product_id HAVING sum(profit::DECIMAL(18, 2)) < 0 ORDER BY total_profit
