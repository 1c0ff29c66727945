WITH latest_active AS (
  SELECT customer_id, customer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, customer_name ASC NULLS FIRST) AS rn
    FROM customers WHERE active AND customer_id IS NOT NULL) WHERE rn = 1
),
before AS (
  SELECT t.txn_id, t.customer_id, c.customer_name, t.transaction_date, t.amount FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log WHERE ingested_at < TIMESTAMPTZ '2025-03-01 00:00:00+00') t
  JOIN latest_active c ON t.customer_id = c.customer_id
  WHERE rn = 1 AND transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND amount > 0
),
after AS (
  SELECT t.txn_id, t.customer_id, c.customer_name, t.transaction_date, t.amount FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log WHERE ingested_at < TIMESTAMPTZ '2025-04-01 00:00:00+00') t
  JOIN latest_active c ON t.customer_id = c.customer_id
  WHERE rn = 1 AND transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND amount > 0
)
SELECT txn_id, CASE WHEN b.amount IS NULL THEN 'insert' WHEN a.amount IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.customer_id, a.customer_name, a.transaction_date, a.amount,
       CASE WHEN a.customer_id IS NOT NULL THEN CASE a.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
                        WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END END AS customer_category,
       b.amount AS previous_amount
FROM before b FULL JOIN after a USING (txn_id)
WHERE a.customer_id IS DISTINCT FROM b.customer_id OR a.customer_name IS DISTINCT FROM b.customer_name
   OR a.transaction_date IS DISTINCT FROM b.transaction_date OR a.amount IS DISTINCT FROM b.amount
