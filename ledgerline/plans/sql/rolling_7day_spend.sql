WITH current_rows AS (
  SELECT txn_id, customer_id, transaction_date, amount, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log) WHERE rn = 1
),
days AS (SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS txn_day, sum(amount) AS day_total FROM current_rows
         WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, txn_day, day_total,
       sum(day_total) OVER (PARTITION BY customer_id ORDER BY txn_day
                            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS rolling_7d_total
FROM days
