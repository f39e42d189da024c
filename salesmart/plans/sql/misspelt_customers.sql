-- over: gold
, names AS (
  SELECT lower(replace(customer_name, ' ', '')) AS name, list_sort(list(DISTINCT customer_id)) AS customers
  FROM silver_customers
  WHERE customer_id IS NOT NULL AND replace(customer_name, ' ', '') <> ''
  GROUP BY ALL
)
SELECT a.name AS name_a, b.name AS name_b, a.customers AS customers_a, b.customers AS customers_b
FROM names a JOIN names b ON a.name < b.name AND damerau_levenshtein(a.name, b.name) = 1
