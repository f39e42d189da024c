-- over: gold
, ranked AS (SELECT c.country, c.phone AS clean, r.phone AS raw
    FROM silver_customers c
    JOIN customer_ranked r ON c.customer_id IS NOT DISTINCT FROM r.customer_id AND r.rn = 1)
SELECT country, count(*) AS customers, count(clean) AS valid_phones, count(*) FILTER (WHERE clean IS NULL) AS missing_phones,
       count(*) FILTER (WHERE clean IS NOT NULL AND regexp_matches(raw, '[xX][0-9]')) AS with_extension,
       count(clean) / count(*) AS valid_share
FROM ranked GROUP BY country
