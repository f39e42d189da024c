SELECT row_id, order_date,
       year(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END)::INTEGER AS year
FROM order_rows
