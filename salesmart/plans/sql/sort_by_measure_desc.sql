-- over: gold
SELECT product_id, count(*) AS rows FROM gold_orders GROUP BY product_id ORDER BY rows DESC, product_id NULLS LAST
