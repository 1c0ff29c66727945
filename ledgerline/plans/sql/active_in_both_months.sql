WITH active AS (
  SELECT DISTINCT date_trunc('month', transaction_date AT TIME ZONE 'UTC')::DATE AS txn_month, customer_id
  FROM transaction_log WHERE amount > 0 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL),
sizes AS (SELECT txn_month, count(*) AS n FROM active GROUP BY txn_month),
shared AS (
  SELECT a.txn_month AS month_a, b.txn_month AS month_b, count(*) AS n
  FROM active a JOIN active b ON a.customer_id = b.customer_id AND a.txn_month < b.txn_month GROUP BY ALL)
SELECT a.txn_month AS month_a, b.txn_month AS month_b, coalesce(s.n, 0) AS in_both, a.n + b.n - coalesce(s.n, 0) AS in_either
FROM sizes a JOIN sizes b ON a.txn_month < b.txn_month LEFT JOIN shared s ON s.month_a = a.txn_month AND s.month_b = b.txn_month
