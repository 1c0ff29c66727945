WITH v AS (SELECT DISTINCT txn_id, customer_id, transaction_date, amount, ingested_at FROM transaction_log),
g AS (SELECT txn_id, count(*) AS versions, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
      FROM v GROUP BY txn_id HAVING count(*) >= 2),
f AS (SELECT txn_id, amount AS first_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at ASC, amount ASC NULLS FIRST) AS rn FROM v)
      WHERE rn = 1),
current_rows AS (
  SELECT txn_id, customer_id, transaction_date, amount, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log) WHERE rn = 1
)
SELECT g.txn_id, g.versions, f.first_amount, c.amount AS current_amount, g.first_ingested_at, g.last_ingested_at
FROM g JOIN f ON g.txn_id = f.txn_id JOIN current_rows c ON g.txn_id = c.txn_id
