WITH current_rows AS (
  SELECT txn_id, customer_id, transaction_date, amount, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log) WHERE rn = 1
),
latest_active AS (
  SELECT customer_id, customer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, customer_name ASC NULLS FIRST) AS rn
    FROM customers WHERE active AND customer_id IS NOT NULL) WHERE rn = 1),
loaded AS (
SELECT t.txn_id, t.customer_id, c.customer_name, t.transaction_date, t.amount, CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver' WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category, 'PROCESSED' AS status
FROM current_rows t JOIN latest_active c ON t.customer_id = c.customer_id
WHERE t.transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND t.amount > 0),
lots AS (
  SELECT *, date_trunc('month', transaction_date AT TIME ZONE 'UTC')::DATE AS txn_month, sha256('audit:' || txn_id) AS lot FROM loaded)
SELECT customer_category, txn_month, txn_id, customer_id, customer_name, transaction_date, amount, stratum_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY customer_category, txn_month) AS stratum_rows,
         row_number() OVER (PARTITION BY customer_category, txn_month ORDER BY lot) AS nth
  FROM lots) WHERE nth <= 25
