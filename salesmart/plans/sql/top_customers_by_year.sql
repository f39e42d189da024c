-- over: gold
, per_customer AS (
    SELECT year, customer_id, max(customer_name) AS customer_name,
           round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit
    FROM gold_orders WHERE year IS NOT NULL AND customer_id IS NOT NULL GROUP BY year, customer_id
)
SELECT * FROM (
    SELECT year, customer_id, customer_name, total_profit,
           (rank() OVER (PARTITION BY year ORDER BY total_profit DESC))::INTEGER AS rank
    FROM per_customer WHERE total_profit IS NOT NULL
) WHERE rank <= 10
