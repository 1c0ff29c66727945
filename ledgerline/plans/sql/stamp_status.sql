SELECT *, 'PROCESSED' AS status FROM transaction_log
