WITH versions AS (SELECT order_id, count(*) AS copies FROM order_rows GROUP BY row_id, order_id, line_no, order_date, ship_date, ship_mode, customer_id, product_id, quantity, price, discount, profit, order_note, source_file, file_modified_at)
SELECT order_id, sum(copies)::BIGINT AS rows, count(*) AS versions, (sum(copies) - count(*))::BIGINT AS exact_copies
FROM versions GROUP BY order_id HAVING sum(copies) > 1
