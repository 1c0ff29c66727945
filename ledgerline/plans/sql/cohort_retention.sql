WITH current_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
                                 transaction_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM transaction_log) WHERE rn = 1
),
months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', transaction_date)) AS DATE) AS month
  FROM current_rows WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       any_value(cohort_customers) AS cohort_customers, count(*) AS active_customers,
       count(*) / any_value(cohort_customers) AS retention
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY 1, 2
