WITH tagged AS (
    SELECT *, list_filter([
            CASE WHEN profit IS NULL OR isnan(profit) THEN 'profit_missing' END,
            CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_not_positive' END,
            CASE WHEN discount IS NULL OR isnan(discount) OR discount < 0 OR discount > 1 THEN 'discount_out_of_range' END,
            CASE WHEN NOT coalesce(regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                   AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL, false) THEN 'order_date_invalid' END,
            CASE WHEN order_id IS NULL THEN 'order_id_missing' END
        ], lambda x: x IS NOT NULL) AS r
    FROM order_rows
)
SELECT row_id, order_id, line_no, order_date, customer_id, product_id, quantity, price, discount, profit, source_file,
       array_to_string(r, ',') AS reasons
FROM tagged WHERE len(r) > 0
