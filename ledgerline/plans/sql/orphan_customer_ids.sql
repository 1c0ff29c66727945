SELECT customer_id, count(*) AS row_count, min(transaction_date) AS first_seen, max(transaction_date) AS last_seen
FROM transaction_log t
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id)
GROUP BY customer_id
