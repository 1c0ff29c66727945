WITH used AS (SELECT customer_id, count(*) AS row_count FROM transaction_log
              WHERE customer_id IS NOT NULL GROUP BY customer_id),
miss AS (SELECT * FROM used u WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = u.customer_id))
SELECT m.customer_id, min(c.customer_id) AS matched_id, m.row_count
FROM miss m JOIN customers c
  ON upper(regexp_replace(c.customer_id, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(m.customer_id, '^\s+|\s+$', '', 'g'))
GROUP BY m.customer_id, m.row_count
