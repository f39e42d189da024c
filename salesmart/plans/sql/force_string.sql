SELECT customer_id, phone FROM customer_rows
