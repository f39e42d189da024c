-- over: gold
SELECT category,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year = 2016), 2)::DOUBLE AS y2016,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year = 2017), 2)::DOUBLE AS y2017,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year = 2018), 2)::DOUBLE AS y2018,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year = 2019), 2)::DOUBLE AS y2019,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year = 2020), 2)::DOUBLE AS y2020,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year = 2021), 2)::DOUBLE AS y2021,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year = 2022), 2)::DOUBLE AS y2022,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year = 2023), 2)::DOUBLE AS y2023,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year NOT BETWEEN 2016 AND 2023), 2)::DOUBLE AS y_other,
       round(sum(profit::DECIMAL(18, 2)) FILTER (WHERE year IS NULL), 2)::DOUBLE AS y_unknown
FROM gold_orders GROUP BY category
