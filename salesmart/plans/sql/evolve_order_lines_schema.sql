WITH parsed AS (
    SELECT delivery_id, partition_no, offset_no, arrived_at, payload,
        CASE WHEN json_valid(payload) THEN payload END::JSON AS doc
    FROM order_feed
),
checked AS (SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS well_formed FROM parsed),
msgs AS (
    SELECT *,
        CASE WHEN well_formed THEN doc->>'Order ID' END AS order_id,
        CASE WHEN well_formed THEN TRY_CAST(doc->>'Line No' AS INTEGER) END AS line_no,
        CASE WHEN well_formed THEN doc->>'op' END AS op,
        CASE WHEN well_formed AND regexp_full_match(doc->>'event_time', '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
             THEN TRY_CAST(doc->>'event_time' AS TIMESTAMPTZ) END AS event_time,
        CASE WHEN well_formed THEN doc->>'Order Date' END AS order_date,
        CASE WHEN well_formed THEN doc->>'Customer ID' END AS customer_id,
        CASE WHEN well_formed THEN doc->>'Product ID' END AS product_id,
        CASE WHEN well_formed THEN TRY_CAST(doc->>'Quantity' AS BIGINT) END AS quantity,
        CASE WHEN well_formed THEN TRY_CAST(doc->>'Price' AS DOUBLE) END AS price,
        CASE WHEN well_formed THEN TRY_CAST(doc->>'Discount' AS DOUBLE) END AS discount,
        CASE WHEN well_formed THEN TRY_CAST(doc->>'Profit' AS DOUBLE) END AS profit,
        CASE WHEN well_formed THEN doc->>'Coupon Code' END AS coupon_code
    FROM checked
),
first_upserts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY partition_no, offset_no ORDER BY arrived_at, delivery_id) AS rn
        FROM msgs WHERE well_formed AND op = 'upsert' AND event_time IS NOT NULL
    ) WHERE rn = 1
)
SELECT row_id, order_id, line_no, order_date, customer_id, product_id, quantity, price, discount, profit,
       NULL::VARCHAR AS coupon_code, NULL::BIGINT AS delivery_id
FROM order_rows
UNION ALL
SELECT NULL::BIGINT, order_id, line_no, order_date, customer_id, product_id, quantity, price, discount, profit,
       coupon_code, delivery_id
FROM msgs WHERE well_formed AND op = 'upsert'
