SELECT row_id, order_id, line_no, customer_id, product_id,
       year(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END)::INTEGER AS year,
       CASE WHEN isfinite(profit) THEN round(profit::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE END AS profit
FROM order_rows
QUALIFY row_number() OVER (PARTITION BY order_id, line_no, CASE WHEN order_id IS NULL THEN row_id END
                           ORDER BY file_modified_at DESC NULLS LAST, row_id DESC NULLS LAST, source_file DESC NULLS LAST) = 1
