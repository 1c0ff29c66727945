WITH current_rows AS (
  SELECT txn_id, customer_id, transaction_date, amount, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log) WHERE rn = 1
), counted AS (
  SELECT *, sum(sign(amount)) OVER (PARTITION BY customer_id, abs(amount) ORDER BY transaction_date, txn_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + (amount < 0)::INT AS level
  FROM current_rows
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND isfinite(amount) AND amount <> 0
), paired AS (
  SELECT *, lag(CASE WHEN amount > 0 THEN txn_id END) OVER same AS purchase_txn_id,
         lag(CASE WHEN amount > 0 THEN transaction_date END) OVER same AS purchase_date
  FROM counted WINDOW same AS (PARTITION BY customer_id, abs(amount), level ORDER BY transaction_date, txn_id)
)
SELECT txn_id AS refund_txn_id, customer_id, transaction_date AS refund_date, amount AS refund_amount, purchase_txn_id, purchase_date
FROM paired WHERE amount < 0
