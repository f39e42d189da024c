SELECT product_id, product_name, array_to_string(list_transform(string_split(trim(product_name, ' '), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS titled FROM product_rows
