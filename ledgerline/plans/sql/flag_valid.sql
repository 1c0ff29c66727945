SELECT *, CAST(CASE WHEN amount IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_valid FROM transaction_log
