WITH c AS (SELECT *, TRY_CAST(value AS DOUBLE) AS num FROM sheet_cells WHERE col_no = 7 AND cell_type = 'n')
SELECT workbook_path, row_no, value, date_1904,
    CASE WHEN num BETWEEN -1 AND 2958466 THEN
        CASE WHEN date_1904 THEN TIMESTAMP '1904-01-01'
             WHEN num >= 60 OR num < 1 THEN TIMESTAMP '1899-12-30'
             ELSE TIMESTAMP '1899-12-31' END + to_milliseconds(round(num * 86400000)::BIGINT)
    END AS stamp
FROM c
