WITH loaded AS (
  SELECT t.customer_id, c.customer_name, t.transaction_date, t.amount,
         CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
                            WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category
  FROM transaction_log t JOIN customers c ON t.customer_id = c.customer_id
  WHERE c.active AND t.transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND t.amount > 0
)
SELECT customer_category, CAST(timezone('UTC', transaction_date) AS DATE) AS txn_day, count(*) AS row_count, sum(amount) AS total_amount
FROM loaded GROUP BY ROLLUP (customer_category, CAST(timezone('UTC', transaction_date) AS DATE))
