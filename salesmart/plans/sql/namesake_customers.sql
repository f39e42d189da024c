-- over: gold
SELECT customer_name, list_sort(list(DISTINCT customer_id)) AS customer_ids, count(DISTINCT customer_id) AS ids
FROM silver_customers
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_name <> ''
GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2
