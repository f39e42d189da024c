-- over: gold
, dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_day
    FROM gold_orders
)
SELECT array_to_string(list_transform(string_split(trim(ship_mode, ' '), ' '),
           lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS ship_mode,
       count(*) AS orders, avg(ship_day - order_date_clean)::DOUBLE AS avg_days,
       min(ship_day - order_date_clean)::INTEGER AS min_days, max(ship_day - order_date_clean)::INTEGER AS max_days
FROM dated WHERE order_date_clean IS NOT NULL AND ship_day IS NOT NULL GROUP BY 1
