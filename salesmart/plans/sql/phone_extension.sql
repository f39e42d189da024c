SELECT customer_id, phone, coalesce(regexp_extract(phone, '[xX]([0-9]+)', 1), '') AS extension FROM customer_rows
