-- over: gold
SELECT customer_id, max(customer_name) AS customer_name, count(DISTINCT order_id) AS orders,
       min(order_date_clean) AS first_order_date, max(order_date_clean) AS last_order_date,
       round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit
FROM gold_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
