-- over: gold
SELECT o.customer_id, o.order_id, c.customer_name, c.country
FROM silver_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
