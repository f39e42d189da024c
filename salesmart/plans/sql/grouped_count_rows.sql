-- over: gold
SELECT customer_id, count(*) AS rows FROM gold_orders GROUP BY customer_id
