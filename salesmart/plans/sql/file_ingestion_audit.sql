WITH d AS (
    SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS parsed
    FROM order_rows
)
SELECT source_file, count(*) AS rows, count(DISTINCT row_id) AS distinct_row_ids,
       count(*) FILTER (WHERE parsed IS NULL) AS bad_dates,
       count(*) FILTER (WHERE profit IS NULL OR isnan(profit)) AS missing_profit,
       min(parsed) AS first_order_date, max(parsed) AS last_order_date,
       max(file_modified_at) AS landed_at, bool_or(ends_with(source_file, '-resend.json')) AS resend
FROM d GROUP BY source_file
