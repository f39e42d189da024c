SELECT product_id, unit_price,
    CASE WHEN regexp_full_match(trim(unit_price, ' '), '\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?( USD)?')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(unit_price, ' '), '^\$', ''), ',| USD$', '', 'g') AS DECIMAL(12, 2)) END AS price
FROM product_rows
