-- over: gold
SELECT DISTINCT year, category FROM gold_orders ORDER BY year NULLS FIRST, category NULLS FIRST
