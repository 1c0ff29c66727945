SELECT *, CASE customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver' WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category FROM transaction_log
