SELECT * FROM product_rows
