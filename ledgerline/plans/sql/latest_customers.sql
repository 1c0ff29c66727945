SELECT customer_id, customer_name, active, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY updated_at DESC NULLS LAST,
                                        CASE WHEN active THEN 0 WHEN NOT active THEN 1 ELSE 2 END,
                                        customer_name ASC NULLS FIRST) AS rn
  FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1
