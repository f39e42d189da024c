-- over: gold
SELECT discount, count(*) AS orders, round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit,
       count(*) FILTER (WHERE profit < 0) AS loss_orders,
       (count(*) FILTER (WHERE profit < 0)) / count(*) AS loss_share
FROM gold_orders GROUP BY discount
