SELECT * FROM transaction_log t
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.active AND c.customer_id = t.customer_id)
