WITH amounts AS (
    SELECT order_id, line_no, CASE WHEN order_id IS NULL THEN row_id END AS lone, row_id, source_file, file_modified_at,
           coalesce(CASE WHEN isfinite(profit) THEN round(profit::VARCHAR::DECIMAL(38, 18), 2) END, 0) AS amount
    FROM order_rows
),
steps AS (
    SELECT hash(order_id, line_no, lone) AS line, date_trunc('month', file_modified_at AT TIME ZONE 'UTC')::DATE AS month, amount,
           lag(amount) OVER (PARTITION BY order_id, line_no, lone
                             ORDER BY file_modified_at NULLS FIRST, row_id NULLS FIRST, source_file NULLS FIRST) AS before
    FROM amounts
),
months AS (
    SELECT month, count(*) FILTER (before IS NULL) AS new_lines, count(DISTINCT line) FILTER (amount <> before) AS corrected_lines,
           coalesce(sum(amount) FILTER (before IS NULL), 0) AS new_profit, coalesce(sum(amount - before), 0) AS corrections
    FROM steps GROUP BY month
)
SELECT month, new_lines, corrected_lines, new_profit::DOUBLE AS new_profit, corrections::DOUBLE AS corrections,
       (sum(new_profit + corrections) OVER (ORDER BY month NULLS FIRST))::DOUBLE AS known_profit
FROM months
