SELECT * FROM transaction_log WHERE amount > 0
