SELECT txn_id, customer_id, transaction_date, amount, ingested_at FROM transaction_log
