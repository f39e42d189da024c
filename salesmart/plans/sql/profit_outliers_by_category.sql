-- over: gold
, rows AS (SELECT order_id, category, profit FROM gold_orders WHERE profit IS NOT NULL),
med AS (SELECT category, median(profit) AS median_profit FROM rows GROUP BY category),
dev AS (
    SELECT r.*, m.median_profit, abs(r.profit - m.median_profit) AS d
    FROM rows r JOIN med m ON r.category IS NOT DISTINCT FROM m.category
),
mad AS (SELECT category, median(d) AS mad FROM dev GROUP BY category)
SELECT dev.order_id, dev.category, dev.profit, dev.median_profit, mad.mad, dev.d / mad.mad AS score
FROM dev JOIN mad ON dev.category IS NOT DISTINCT FROM mad.category
WHERE mad.mad > 0 AND dev.d > 5 * mad.mad
