-- over: gold
SELECT customer_name,
       year(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_strptime(order_date, '%d/%m/%Y') END)::INTEGER AS order_year,
       round(sum(profit::DECIMAL(18, 2)), 2)::DOUBLE AS total_profit
FROM gold_orders GROUP BY ALL ORDER BY customer_name NULLS FIRST, order_year NULLS FIRST
