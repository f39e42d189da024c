-- over: gold
, latest_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY file_modified_at DESC, row_id DESC) AS r
        FROM order_rows WHERE order_id IS NOT NULL AND line_no IS NOT NULL
    ) WHERE r = 1
),
line_side AS (
    SELECT year(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(order_date, '%d/%m/%Y') END)::INTEGER AS order_year,
           count(*) AS lines,
           sum(CASE WHEN isnan(profit) THEN NULL ELSE round(profit::VARCHAR::DECIMAL(38, 18), 2) END) AS line_total
    FROM latest_lines GROUP BY 1
),
order_side AS (
    SELECT year(order_date_clean)::INTEGER AS order_year, sum(profit::DECIMAL(18, 2)) AS order_total
    FROM silver_orders WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(l.order_year, o.order_year) AS order_year, coalesce(l.lines, 0) AS lines,
       coalesce(l.line_total, 0)::DOUBLE AS line_profit, coalesce(o.order_total, 0)::DOUBLE AS order_profit,
       (coalesce(l.line_total, 0) - coalesce(o.order_total, 0))::DOUBLE AS dropped_profit
FROM line_side l FULL OUTER JOIN order_side o ON l.order_year IS NOT DISTINCT FROM o.order_year
