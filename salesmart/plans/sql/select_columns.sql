-- over: gold
SELECT customer_id, customer_name, country FROM silver_customers
