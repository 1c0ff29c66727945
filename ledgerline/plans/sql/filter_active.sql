SELECT * FROM customers WHERE active
