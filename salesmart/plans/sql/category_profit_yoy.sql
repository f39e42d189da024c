-- over: gold
, yearly AS (
    SELECT category, year, round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit
    FROM gold_orders WHERE year IS NOT NULL GROUP BY category, year
)
SELECT a.category, a.year, a.total_profit, b.total_profit AS prev_profit,
       CASE WHEN a.total_profit IS NOT NULL AND b.total_profit IS NOT NULL AND b.total_profit <> 0
            THEN (a.total_profit - b.total_profit) / abs(b.total_profit) END AS growth
FROM yearly a LEFT JOIN yearly b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
