SELECT customer_id, customer_name, array_to_string(list_transform(string_split(trim(regexp_replace(regexp_replace(customer_name, '[^A-Za-z0-9 ]', ' ', 'g'), '\s+', ' ', 'g'), ' '), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS cleaned FROM customer_rows
