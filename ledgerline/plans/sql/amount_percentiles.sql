WITH loaded AS (
  SELECT t.customer_id, c.customer_name, t.transaction_date, t.amount,
         CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
                            WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category
  FROM transaction_log t JOIN customers c ON t.customer_id = c.customer_id
  WHERE c.active AND t.transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND t.amount > 0
),
ranked AS (SELECT customer_category, amount,
                  row_number() OVER (PARTITION BY customer_category ORDER BY amount) AS rn,
                  count(*) OVER (PARTITION BY customer_category) AS n
           FROM loaded WHERE amount IS NOT NULL)
SELECT customer_category, max(n) AS row_count,
       min(amount) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       min(amount) FILTER (WHERE rn * 100 >= n * 90) AS p90,
       min(amount) FILTER (WHERE rn * 100 >= n * 99) AS p99
FROM ranked GROUP BY customer_category
