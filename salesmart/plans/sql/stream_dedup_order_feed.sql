SELECT delivery_id, partition_no, offset_no, arrived_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY partition_no, offset_no ORDER BY arrived_at, delivery_id) AS rn
    FROM order_feed
) WHERE rn = 1
