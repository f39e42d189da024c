SELECT workbook_path, col_no, value AS raw_header,
       regexp_replace(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ', '_'), '[,;{}()\n\t=]', '', 'g') AS clean_name,
       lower(regexp_replace(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ', '_'), '[,;{}()\n\t=]', '', 'g')) AS lower_name
FROM sheet_cells WHERE row_no = 1
