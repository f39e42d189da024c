-- over: gold
, lines AS (SELECT order_id, count(DISTINCT line_no) AS n FROM order_rows WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT year(CASE WHEN regexp_full_match(s.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_strptime(s.order_date, '%d/%m/%Y') END)::INTEGER AS order_year,
       count(*) AS orders, sum(l.n)::BIGINT AS lines, (sum(l.n) - count(*))::BIGINT AS lost_lines
FROM lines l JOIN silver_orders s ON s.order_id = l.order_id
GROUP BY 1
