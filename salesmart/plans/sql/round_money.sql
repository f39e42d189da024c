SELECT row_id, profit,
       CASE WHEN isnan(profit) THEN NULL ELSE round(profit::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE END AS rounded
FROM order_rows
