WITH sizes AS (SELECT order_id, count(DISTINCT line_no) AS lines FROM order_rows WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT lines, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share FROM sizes GROUP BY lines
