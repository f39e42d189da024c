SELECT * FROM order_rows
