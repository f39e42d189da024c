-- over: gold
SELECT year, category, round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit FROM gold_orders GROUP BY year, category
