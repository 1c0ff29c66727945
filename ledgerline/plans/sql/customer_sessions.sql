WITH current_rows AS (
  SELECT txn_id, customer_id, transaction_date, amount, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log) WHERE rn = 1
), pauses AS (
  SELECT *, coalesce(epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER w) >= 1800000000, true) AS starts
  FROM current_rows WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, txn_id)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY transaction_date, txn_id ROWS UNBOUNDED PRECEDING) AS nth
  FROM pauses
)
SELECT customer_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end, count(*) AS txn_count,
       coalesce(sum(amount) FILTER (amount > 0 AND isfinite(amount)), 0) AS purchase_total
FROM numbered GROUP BY customer_id, nth
