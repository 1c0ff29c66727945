WITH loaded AS (
  SELECT t.transaction_date FROM transaction_log t JOIN customers c ON t.customer_id = c.customer_id
  WHERE c.active AND t.transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND t.amount > 0)
SELECT CAST(timezone('UTC', transaction_date) AS DATE) AS txn_day, count(*) AS source_rows, count(*) AS target_rows FROM loaded GROUP BY 1
