WITH t AS (SELECT * FROM order_rows)
SELECT * FROM (VALUES
    ('row_id', 'bigint', 'bigint', true, true, (SELECT count(*) FILTER (WHERE row_id IS NULL) FROM t), 0),
    ('order_id', 'string', 'string', true, true, (SELECT count(*) FILTER (WHERE order_id IS NULL) FROM t), 0),
    ('line_no', 'int', 'int', true, true, (SELECT count(*) FILTER (WHERE line_no IS NULL) FROM t), 0),
    ('order_date', 'date', 'string', true, true, (SELECT count(*) FILTER (WHERE order_date IS NULL) FROM t),
        (SELECT count(*) FILTER (WHERE order_date IS NOT NULL AND NOT coalesce(
            regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL, false)) FROM t)),
    ('ship_date', 'date', 'string', true, true, (SELECT count(*) FILTER (WHERE ship_date IS NULL) FROM t),
        (SELECT count(*) FILTER (WHERE ship_date IS NOT NULL AND NOT coalesce(
            regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(ship_date, '%d/%m/%Y') IS NOT NULL, false)) FROM t)),
    ('ship_mode', 'string', 'string', true, true, (SELECT count(*) FILTER (WHERE ship_mode IS NULL) FROM t), 0),
    ('customer_id', 'string', 'string', true, true, (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM t), 0),
    ('product_id', 'string', 'string', true, true, (SELECT count(*) FILTER (WHERE product_id IS NULL) FROM t), 0),
    ('quantity', 'bigint', 'bigint', true, true, (SELECT count(*) FILTER (WHERE quantity IS NULL) FROM t), 0),
    ('price', 'double', 'double', true, true, (SELECT count(*) FILTER (WHERE price IS NULL) FROM t), 0),
    ('discount', 'double', 'double', true, true, (SELECT count(*) FILTER (WHERE discount IS NULL) FROM t), 0),
    ('profit', 'double', 'double', true, true, (SELECT count(*) FILTER (WHERE profit IS NULL) FROM t), 0)
) AS v(column_name, expected_type, actual_type, present, type_ok, null_count, bad_count)
