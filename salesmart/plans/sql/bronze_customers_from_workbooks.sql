WITH cells AS (
    SELECT *, TRY_CAST(value AS DOUBLE) AS num FROM sheet_cells WHERE row_no > 1
),
typed AS (
    SELECT workbook_path, row_no, col_no,
        CASE WHEN cell_type IN ('s', 'inlineStr', 'str', 'n') THEN value END AS txt,
        CASE
            WHEN col_no = 7 AND cell_type = 'n' AND num BETWEEN -1 AND 2958466 THEN
                CASE WHEN date_1904 THEN TIMESTAMP '1904-01-01'
                     WHEN num >= 60 OR num < 1 THEN TIMESTAMP '1899-12-30'
                     ELSE TIMESTAMP '1899-12-31' END
                + to_milliseconds(round(num * 86400000)::BIGINT)
            WHEN col_no = 7 AND cell_type = 'd' THEN TRY_CAST(value AS TIMESTAMP)
        END AS ts,
        CASE WHEN cell_type IN ('n', 'str') THEN num END AS credit,
        CASE WHEN cell_type = 'b' THEN value = '1' END AS flag
    FROM cells
)
SELECT workbook_path, row_no::INTEGER AS sheet_row,
    max(txt) FILTER (WHERE col_no = 1) AS customer_id,
    max(txt) FILTER (WHERE col_no = 2) AS customer_name,
    max(txt) FILTER (WHERE col_no = 3) AS email,
    max(txt) FILTER (WHERE col_no = 4) AS phone,
    max(txt) FILTER (WHERE col_no = 5) AS segment,
    max(txt) FILTER (WHERE col_no = 6) AS country,
    max(ts) FILTER (WHERE col_no = 7) AS signup_date,
    max(credit) FILTER (WHERE col_no = 8) AS credit_limit,
    max(flag::INTEGER) FILTER (WHERE col_no = 9)::BOOLEAN AS active
FROM typed GROUP BY workbook_path, row_no
