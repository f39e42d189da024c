SELECT customer_id, phone,
       CASE WHEN phone IS NULL OR contains(phone, '#ERROR!') OR trim(phone, ' ') = '' THEN NULL ELSE phone END AS checked
FROM customer_rows
