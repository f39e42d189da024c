WITH d AS (
    SELECT file_modified_at, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS parsed
    FROM order_rows
),
l AS (SELECT year(parsed)::INTEGER AS order_year, (timezone('UTC', file_modified_at)::DATE - parsed) AS lag FROM d WHERE parsed IS NOT NULL)
SELECT order_year, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows, max(lag)::INTEGER AS max_lag_days,
       (count(*) FILTER (WHERE lag > 7)) / count(*) AS late_share
FROM l GROUP BY order_year
