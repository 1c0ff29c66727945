WITH loaded AS (
  SELECT t.customer_id, c.customer_name, t.transaction_date, t.amount,
         CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
                            WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category
  FROM transaction_log t JOIN customers c ON t.customer_id = c.customer_id
  WHERE c.active AND t.transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND t.amount > 0
),
spend AS (SELECT customer_id, sum(amount) AS total_amount, count(*) AS row_count FROM loaded GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id ASC) AS INTEGER) AS spend_rank,
       customer_id, total_amount, row_count
FROM spend ORDER BY total_amount DESC, customer_id ASC LIMIT 10
