SELECT product_id, product_name, category, sub_category, state AS product_state, unit_price FROM product_rows
