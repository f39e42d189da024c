-- over: gold
SELECT o.product_id, o.order_id, p.category, p.sub_category
FROM silver_orders o LEFT JOIN silver_products p ON o.product_id = p.product_id
