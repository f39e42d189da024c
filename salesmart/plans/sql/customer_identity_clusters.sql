WITH RECURSIVE rows AS (SELECT * FROM customer_rows WHERE customer_id IS NOT NULL),
keys AS (
    SELECT DISTINCT customer_id, k FROM (
        SELECT customer_id, 'e:' || nullif(lower(trim(email, ' ')), '') AS k FROM rows
        UNION ALL
        SELECT customer_id,
            CASE WHEN length(d) = 10 THEN 'p:' || d
                 WHEN length(d) = 11 AND starts_with(d, '1') THEN 'p:' || d[2:] END
        FROM (SELECT customer_id, regexp_replace(regexp_extract(phone, '^([^xX]*)', 1), '[^0-9]', '', 'g') AS d FROM rows)
    ) WHERE k IS NOT NULL
),
edges AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM keys a JOIN keys b ON a.k = b.k
),
reach(src, dst) AS (
    SELECT DISTINCT customer_id, customer_id FROM rows
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
labels AS (SELECT src AS customer_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
