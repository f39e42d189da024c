-- over: gold
, monthly AS (
    SELECT date_trunc('month', order_date_clean)::DATE AS month, count(order_id) AS orders,
           sum(profit::DECIMAL(18, 2)) AS total
    FROM gold_orders WHERE order_date_clean IS NOT NULL GROUP BY 1
)
SELECT month, orders, round(total, 2)::DOUBLE AS monthly_profit,
       round(sum(coalesce(total, 0)) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)::DOUBLE AS running_profit
FROM monthly
