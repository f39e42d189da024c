-- over: gold
SELECT order_id, customer_id, customer_name FROM gold_orders WHERE customer_name IS NULL
