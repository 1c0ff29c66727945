SELECT * FROM (
  SELECT t.*, CASE WHEN t.customer_id IS NULL THEN 'null_customer_id'
            WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.active AND c.customer_id = t.customer_id) THEN 'unknown_customer'
            WHEN t.transaction_date IS NULL THEN 'null_transaction_date'
            WHEN t.transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'before_batch_date'
            WHEN t.amount IS NULL THEN 'null_amount'
            WHEN t.amount <= 0 THEN 'non_positive_amount'
            ELSE 'loaded' END AS reason FROM transaction_log t)
WHERE reason <> 'loaded'
