SELECT customer_id, phone, coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')), 0)::INTEGER AS digits,
       coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')), 0) >= 7 AS enough
FROM customer_rows
