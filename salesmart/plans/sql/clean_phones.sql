SELECT customer_id, phone AS raw_phone,
    CASE
        WHEN phone IS NULL OR contains(phone, '#ERROR!') OR trim(phone, ' ') = '' THEN NULL
        WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) < 7 THEN NULL
        WHEN regexp_matches(phone, '[xX][0-9]') THEN phone || ' x' || regexp_extract(phone, '[xX]([0-9]+)', 1)
        ELSE phone
    END AS clean_phone,
    coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')), 0)::INTEGER AS digits,
    nullif(regexp_extract(phone, '[xX]([0-9]+)', 1), '') AS extension,
    CASE
        WHEN contains(phone, '#ERROR!') THEN 'error_marker'
        WHEN phone IS NULL OR trim(phone, ' ') = '' THEN 'blank'
        WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) < 7 THEN 'too_short'
    END AS reason
FROM customer_rows
