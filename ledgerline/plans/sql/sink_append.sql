SELECT * FROM customers UNION ALL SELECT * FROM customers WHERE active
