-- over: gold
SELECT year, customer_name, count(order_id) AS orders FROM gold_orders GROUP BY year, customer_name
