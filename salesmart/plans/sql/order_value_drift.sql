WITH amounts AS (
    SELECT date_trunc('month', file_modified_at AT TIME ZONE 'UTC')::DATE AS month,
           unnest(['price', 'quantity', 'discount', 'profit']) AS column_name, unnest([price, quantity::DOUBLE, discount, profit]) AS amount
    FROM order_rows
),
months AS (
    SELECT month, column_name, count(*) FILTER (WHERE NOT isnan(amount)) AS value_count,
           count(*) - count(*) FILTER (WHERE NOT isnan(amount)) AS missing_count
    FROM amounts GROUP BY ALL
),
pairs AS (
    SELECT month, column_name, value_count AS n, lag(value_count) OVER w AS m, lag(month) OVER w AS before
    FROM months WHERE value_count > 0 WINDOW w AS (PARTITION BY column_name ORDER BY month)
),
steps AS (
    SELECT p.month, p.column_name, amount, count(*) FILTER (WHERE a.month = p.month) / any_value(n) AS new, count(*) FILTER (WHERE a.month = before) / any_value(m) AS old
    FROM pairs p JOIN amounts a ON a.column_name = p.column_name AND a.month IN (p.month, p.before) AND NOT isnan(amount)
    WHERE before IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT month, column_name, abs(sum(new - old) OVER (PARTITION BY month, column_name ORDER BY amount)) AS gap FROM steps
),
far AS (SELECT month, column_name, max(gap) AS distance FROM gaps GROUP BY ALL)
SELECT month, column_name, value_count, missing_count, distance, distance > 1.95 * sqrt(1 / n + 1 / m) AS shifted
FROM months LEFT JOIN far USING (month, column_name) LEFT JOIN pairs USING (month, column_name)
