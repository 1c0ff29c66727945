SELECT txn_id, customer_id, transaction_date, amount, ingested_at, count(*) AS copies
FROM transaction_log GROUP BY ALL HAVING count(*) > 1
