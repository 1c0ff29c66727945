SELECT t.customer_id, t.txn_id, t.transaction_date, t.amount, t.ingested_at,
       c.customer_name, c.active, c.updated_at
FROM transaction_log t JOIN customers c ON t.customer_id = c.customer_id
