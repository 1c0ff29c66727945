SELECT t.txn_id, t.ingested_at, t.customer_id, c.customer_name, t.transaction_date, t.amount,
       CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver' WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category, 'PROCESSED' AS status
FROM transaction_log t JOIN customers c ON t.customer_id = c.customer_id
WHERE c.active AND t.ingested_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND t.ingested_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'
  AND t.transaction_date IS NOT NULL AND t.amount > 0
