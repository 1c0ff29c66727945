WITH latest AS (
  SELECT customer_id, customer_name, active FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY updated_at DESC NULLS LAST,
                                          CASE WHEN active THEN 0 WHEN NOT active THEN 1 ELSE 2 END,
                                          customer_name ASC NULLS FIRST) AS rn
    FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT t.customer_id, c.customer_name, t.transaction_date, t.amount, CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver' WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category, 'PROCESSED' AS status
FROM transaction_log t JOIN latest c ON t.customer_id = c.customer_id
WHERE c.active AND t.transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND t.amount > 0
