-- over: gold
SELECT customer_id, customer_name, count(*) AS missing_orders
FROM gold_orders WHERE customer_name IS NULL
GROUP BY customer_id, customer_name ORDER BY missing_orders DESC
