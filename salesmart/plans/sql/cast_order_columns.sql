SELECT row_id, order_id, line_no,
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_date,
    customer_id, product_id, quantity, price, discount,
    CASE WHEN isnan(profit) THEN NULL ELSE round(profit::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE END AS profit
FROM order_rows
