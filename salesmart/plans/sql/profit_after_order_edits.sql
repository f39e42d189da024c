-- over: gold
, parsed AS (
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
base AS (
    SELECT order_id, line_no, order_date, customer_id, product_id, quantity, price, discount, profit,
           NULL::BIGINT AS last_delivery_id, false AS deleted, 0 AS src,
           NULL::TIMESTAMPTZ AS event_time, NULL::TIMESTAMPTZ AS arrived_at, NULL::BIGINT AS delivery_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY file_modified_at DESC, row_id DESC) AS rn
        FROM order_rows WHERE order_id IS NOT NULL AND line_no IS NOT NULL
    ) WHERE rn = 1
),
changes AS (
    SELECT order_id, line_no,
           CASE WHEN op = 'upsert' THEN order_date END, CASE WHEN op = 'upsert' THEN customer_id END,
           CASE WHEN op = 'upsert' THEN product_id END, CASE WHEN op = 'upsert' THEN quantity END,
           CASE WHEN op = 'upsert' THEN price END, CASE WHEN op = 'upsert' THEN discount END,
           CASE WHEN op = 'upsert' THEN profit END, CASE WHEN op = 'upsert' THEN delivery_id END,
           op = 'delete', 1, event_time, arrived_at, delivery_id
    FROM msgs
    WHERE well_formed AND order_id IS NOT NULL AND line_no IS NOT NULL AND op IN ('upsert', 'delete') AND event_time IS NOT NULL
),
winner AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no
            ORDER BY src DESC, event_time DESC, arrived_at DESC, delivery_id DESC) AS rn
        FROM (SELECT * FROM base UNION ALL SELECT * FROM changes)
    ) WHERE rn = 1
),
sides AS (
    SELECT 'landed' AS side, order_date, product_id, profit FROM base
    UNION ALL
    SELECT 'current', order_date, product_id, profit FROM winner WHERE NOT deleted
),
valued AS (
    SELECT side, year(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END)::INTEGER AS year, category,
           CASE WHEN isfinite(profit) THEN round(profit::VARCHAR::DECIMAL(38, 18), 2) END AS cents
    FROM sides LEFT JOIN silver_products USING (product_id)
)
SELECT year, category,
       count(*) FILTER (WHERE side = 'landed') AS landed_lines, count(*) FILTER (WHERE side = 'current') AS current_lines,
       sum(cents) FILTER (WHERE side = 'landed')::DOUBLE AS landed_profit, sum(cents) FILTER (WHERE side = 'current')::DOUBLE AS current_profit,
       (coalesce(sum(cents) FILTER (WHERE side = 'current'), 0) - coalesce(sum(cents) FILTER (WHERE side = 'landed'), 0))::DOUBLE AS change
FROM valued GROUP BY 1, 2
