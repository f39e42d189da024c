-- over: gold
, per_customer AS (
    SELECT year, customer_id, count(DISTINCT order_id) AS n FROM gold_orders
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND year IS NOT NULL GROUP BY year, customer_id
)
SELECT year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM per_customer GROUP BY year
