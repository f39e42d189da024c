-- over: gold
SELECT order_id, customer_id, product_id, year,
       customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM silver_customers WHERE customer_id IS NOT NULL) AS missing_customer,
       product_id IS NULL OR product_id NOT IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL) AS missing_product
FROM gold_orders
WHERE customer_id IS NULL OR product_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM silver_customers WHERE customer_id IS NOT NULL)
   OR product_id NOT IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL)
