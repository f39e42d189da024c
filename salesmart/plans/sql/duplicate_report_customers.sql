WITH versions AS (SELECT customer_id, count(*) AS copies FROM customer_rows GROUP BY customer_id, customer_name, email, phone, address, segment, country, city, state, postal_code, updated_at, source_file)
SELECT customer_id, sum(copies)::BIGINT AS rows, count(*) AS versions, (sum(copies) - count(*))::BIGINT AS exact_copies
FROM versions GROUP BY customer_id HAVING sum(copies) > 1
