WITH ids AS (
  SELECT transaction_date, amount,
         CASE WHEN EXISTS (SELECT 1 FROM customers c WHERE c.active AND c.customer_id = t.customer_id) THEN customer_id
              ELSE upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) END AS customer_id
  FROM transaction_log t
)
SELECT t.customer_id, c.customer_name, t.transaction_date, t.amount,
       CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
                        WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category,
       'PROCESSED' AS status
FROM ids t JOIN customers c ON t.customer_id = c.customer_id
WHERE c.active AND t.transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND t.amount > 0
