WITH current_rows AS (
  SELECT txn_id, customer_id, transaction_date, amount, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log) WHERE rn = 1
)
SELECT txn_id, customer_id, transaction_date, lag(txn_id) OVER w AS prev_txn_id,
       (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER w)) / 1000000.0 AS gap_seconds
FROM current_rows
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, txn_id)
