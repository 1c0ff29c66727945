SELECT customer_id, customer_name FROM customers WHERE active
