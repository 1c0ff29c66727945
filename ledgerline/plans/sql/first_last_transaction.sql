WITH current_rows AS (
  SELECT txn_id, customer_id, transaction_date, amount, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log) WHERE rn = 1
)
SELECT customer_id,
       first(txn_id ORDER BY transaction_date ASC, txn_id ASC) AS first_txn_id,
       min(transaction_date) AS first_transaction,
       first(txn_id ORDER BY transaction_date DESC, txn_id DESC) AS last_txn_id,
       max(transaction_date) AS last_transaction,
       count(*) AS txn_count
FROM current_rows WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_id
