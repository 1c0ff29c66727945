SELECT CAST(date_trunc('month', timezone('UTC', transaction_date)) AS DATE) AS txn_month,
       count(DISTINCT customer_id) AS active_customers, count(*) AS row_count, sum(amount) AS total_amount
FROM transaction_log
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
GROUP BY 1
