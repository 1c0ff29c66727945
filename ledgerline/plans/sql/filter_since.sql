SELECT * FROM transaction_log WHERE transaction_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
