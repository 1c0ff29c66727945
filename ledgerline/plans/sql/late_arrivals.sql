SELECT CAST(timezone('UTC', transaction_date) AS DATE) AS txn_day, count(*) AS total_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(transaction_date) > 86400000000) AS late_rows,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(transaction_date)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM transaction_log WHERE transaction_date IS NOT NULL GROUP BY 1
