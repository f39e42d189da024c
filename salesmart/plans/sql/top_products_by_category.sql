-- over: gold
, per_product AS (
    SELECT category, product_id, count(order_id) AS orders,
           round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit
    FROM gold_orders WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY category, product_id
)
SELECT * FROM (
    SELECT category, product_id, orders, total_profit,
           (rank() OVER (PARTITION BY category ORDER BY orders DESC))::INTEGER AS rank
    FROM per_product
) WHERE rank <= 5
