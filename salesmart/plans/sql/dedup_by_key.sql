-- over: gold
SELECT * EXCLUDE (rn) FROM order_ranked WHERE rn = 1
