WITH txns AS (
  SELECT row_number() OVER () AS n, customer_id, transaction_date, amount FROM transaction_log
  WHERE transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND amount > 0
),
matched AS (
  SELECT t.*, c.customer_name, c.active, c.updated_at, coalesce(c.updated_at > t.transaction_date, false) AS later
  FROM txns t JOIN customers c ON t.customer_id = c.customer_id
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY n
    ORDER BY later, CASE WHEN later THEN epoch_us(updated_at) ELSE -epoch_us(updated_at) END NULLS LAST,
             CASE WHEN active THEN 0 WHEN NOT active THEN 1 ELSE 2 END, customer_name NULLS FIRST) AS rn
  FROM matched
)
SELECT customer_id, customer_name, transaction_date, amount,
       CASE customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
                        WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category,
       'PROCESSED' AS status
FROM ranked WHERE rn = 1 AND active
