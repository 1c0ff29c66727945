SELECT 'transaction_log' AS table_name, 'txn_id' AS column_name, count(*) AS total_rows, count(*) - count(txn_id) AS null_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(txn_id))::DOUBLE / count(*) END AS null_share FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 'customer_id' AS column_name, count(*) AS total_rows, count(*) - count(customer_id) AS null_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(customer_id))::DOUBLE / count(*) END AS null_share FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 'transaction_date' AS column_name, count(*) AS total_rows, count(*) - count(transaction_date) AS null_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(transaction_date))::DOUBLE / count(*) END AS null_share FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 'amount' AS column_name, count(*) AS total_rows, count(*) - count(amount) AS null_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(amount))::DOUBLE / count(*) END AS null_share FROM transaction_log
UNION ALL
SELECT 'transaction_log' AS table_name, 'ingested_at' AS column_name, count(*) AS total_rows, count(*) - count(ingested_at) AS null_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(ingested_at))::DOUBLE / count(*) END AS null_share FROM transaction_log
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS total_rows, count(*) - count(customer_id) AS null_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(customer_id))::DOUBLE / count(*) END AS null_share FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, count(*) AS total_rows, count(*) - count(customer_name) AS null_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(customer_name))::DOUBLE / count(*) END AS null_share FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'active' AS column_name, count(*) AS total_rows, count(*) - count(active) AS null_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(active))::DOUBLE / count(*) END AS null_share FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'updated_at' AS column_name, count(*) AS total_rows, count(*) - count(updated_at) AS null_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(updated_at))::DOUBLE / count(*) END AS null_share FROM customers
