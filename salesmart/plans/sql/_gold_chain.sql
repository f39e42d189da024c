-- Silver and gold layers over the landed inputs, as common table expressions.
-- title(x) upper-cases the first character of each space-separated word and lower-cases the rest.
WITH
customer_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, customer_name ASC NULLS FIRST, phone ASC NULLS FIRST, email ASC NULLS FIRST
    ) AS rn
    FROM customer_rows
),
silver_customers AS (
    SELECT
        customer_id,
        array_to_string(list_transform(string_split(
            trim(regexp_replace(regexp_replace(customer_name, '[^A-Za-z ]', ' ', 'g'), '\s+', ' ', 'g'), ' '), ' '),
            lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS customer_name,
        email,
        CASE
            WHEN phone IS NULL OR contains(phone, '#ERROR!') OR trim(phone, ' ') = '' THEN NULL
            WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) < 7 THEN NULL
            WHEN regexp_matches(phone, '[xX][0-9]') THEN phone || ' x' || regexp_extract(phone, '[xX]([0-9]+)', 1)
            ELSE phone
        END AS phone,
        address, segment,
        array_to_string(list_transform(string_split(trim(country, ' '), ' '),
            lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS country,
        city, state, postal_code, updated_at, source_file
    FROM customer_ranked WHERE rn = 1
),
product_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY state ASC NULLS FIRST, product_name ASC NULLS FIRST, unit_price ASC NULLS FIRST,
                 category ASC NULLS FIRST, sub_category ASC NULLS FIRST
    ) AS rn
    FROM product_rows
),
silver_products AS (
    SELECT
        product_id,
        array_to_string(list_transform(string_split(trim(product_name, ' '), ' '),
            lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS product_name,
        category, sub_category, state AS product_state, unit_price
    FROM product_ranked WHERE rn = 1
),
order_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY line_no ASC NULLS FIRST, product_id ASC NULLS FIRST, profit ASC NULLS FIRST,
                 row_id ASC NULLS FIRST, file_modified_at ASC NULLS FIRST
    ) AS rn
    FROM order_rows
),
silver_orders AS (
    SELECT
        row_id, order_id, line_no, order_date, ship_date, ship_mode, customer_id, product_id,
        quantity, price, discount,
        CASE WHEN isnan(profit) THEN NULL ELSE round(profit::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE END AS profit,
        order_note, source_file, file_modified_at,
        CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date_clean
    FROM order_ranked WHERE rn = 1
),
gold_orders AS (
    SELECT o.*, year(o.order_date_clean)::INTEGER AS year,
           c.customer_name, c.country, p.category, p.sub_category
    FROM silver_orders o
    LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
    LEFT JOIN silver_products p ON o.product_id = p.product_id
)
