SELECT count(*) - count(t.amount) AS invalid_records, count(t.amount) AS processed_records
FROM transaction_log t JOIN customers c ON t.customer_id = c.customer_id
WHERE c.active AND t.transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
