WITH current_rows AS (
  SELECT txn_id, customer_id, transaction_date, amount, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log) WHERE rn = 1
),
latest AS (
SELECT customer_id, customer_name, active, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY updated_at DESC NULLS LAST,
                                        CASE WHEN active THEN 0 WHEN NOT active THEN 1 ELSE 2 END,
                                        customer_name ASC NULLS FIRST) AS rn
  FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
usable AS (
  SELECT customer_id, amount, date_trunc('month', transaction_date AT TIME ZONE 'UTC')::DATE AS txn_month FROM current_rows
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND isfinite(amount)),
months AS (
  SELECT customer_id, unnest(generate_series(min(txn_month), (SELECT max(txn_month) FROM usable), INTERVAL 1 MONTH))::DATE AS statement_month
  FROM usable GROUP BY customer_id),
monthly AS (
  SELECT m.customer_id, statement_month, count(amount) AS txn_count, coalesce(sum(amount) FILTER (amount > 0), 0) AS purchases,
         coalesce(sum(amount) FILTER (amount < 0), 0) AS refunds
  FROM months m LEFT JOIN usable u ON u.customer_id = m.customer_id AND txn_month = statement_month GROUP BY ALL),
balances AS (
  SELECT *, sum(purchases + refunds) OVER (PARTITION BY customer_id ORDER BY statement_month) AS balance FROM monthly)
SELECT b.customer_id, statement_month, customer_name, txn_count,
       round(coalesce(lag(balance) OVER (PARTITION BY b.customer_id ORDER BY statement_month), 0), 2) AS opening_balance,
       round(purchases, 2) AS purchases, round(refunds, 2) AS refunds, round(balance, 2) AS closing_balance
FROM balances b LEFT JOIN latest l ON l.customer_id = b.customer_id
