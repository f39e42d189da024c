SELECT product_id, list_sort(list_distinct(list(state))) AS states, count(*) AS rows, min(state) AS kept_state
FROM product_rows GROUP BY product_id HAVING count(DISTINCT state) >= 2
