WITH c AS (SELECT DISTINCT customer_id FROM customer_rows WHERE customer_id IS NOT NULL),
p AS (SELECT DISTINCT product_id FROM product_rows WHERE product_id IS NOT NULL),
tagged AS (
    SELECT o.row_id, o.order_id, o.source_file,
        list_filter([
            CASE WHEN o.profit IS NULL OR isnan(o.profit) THEN 'profit_missing' END,
            CASE WHEN o.quantity IS NULL OR o.quantity <= 0 THEN 'quantity_not_positive' END,
            CASE WHEN o.discount IS NULL OR isnan(o.discount) OR o.discount < 0 OR o.discount > 1 THEN 'discount_out_of_range' END,
            CASE WHEN NOT coalesce(regexp_full_match(o.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                   AND try_strptime(o.order_date, '%d/%m/%Y') IS NOT NULL, false) THEN 'order_date_invalid' END,
            CASE WHEN o.customer_id IS NULL OR c.customer_id IS NULL THEN 'customer_unknown' END,
            CASE WHEN o.product_id IS NULL OR p.product_id IS NULL THEN 'product_unknown' END,
            CASE WHEN o.order_id IS NULL THEN 'order_id_missing' END
        ], lambda x: x IS NOT NULL) AS failed
    FROM order_rows o
    LEFT JOIN c ON o.customer_id = c.customer_id
    LEFT JOIN p ON o.product_id = p.product_id
)
SELECT row_id, order_id, source_file, failed, len(failed) = 0 AS passed FROM tagged
