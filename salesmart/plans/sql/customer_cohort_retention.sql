-- over: gold
, active AS (
    SELECT DISTINCT customer_id, year AS order_year FROM gold_orders
    WHERE customer_id IS NOT NULL AND year IS NOT NULL
),
cohort AS (SELECT customer_id, min(order_year) AS cohort_year FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohort GROUP BY cohort_year)
SELECT c.cohort_year, a.order_year, s.cohort_size, count(*) AS active_customers,
       count(*) / s.cohort_size AS retention
FROM active a JOIN cohort c USING (customer_id) JOIN sizes s USING (cohort_year)
GROUP BY c.cohort_year, a.order_year, s.cohort_size
