WITH b AS (SELECT DISTINCT order_id, product_id FROM order_rows WHERE order_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS total FROM b),
per AS (SELECT product_id, count(*) AS k FROM b GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders, pa.k AS orders_a, pb.k AS orders_b, orders * n.total / (pa.k * pb.k) AS lift
FROM pairs JOIN per pa ON pa.product_id = product_a JOIN per pb ON pb.product_id = product_b, n
