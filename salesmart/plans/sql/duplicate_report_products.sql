WITH versions AS (SELECT product_id, count(*) AS copies FROM product_rows GROUP BY product_id, product_name, category, sub_category, state, unit_price)
SELECT product_id, sum(copies)::BIGINT AS rows, count(*) AS versions, (sum(copies) - count(*))::BIGINT AS exact_copies
FROM versions GROUP BY product_id HAVING sum(copies) > 1
