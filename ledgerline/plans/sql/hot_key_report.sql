WITH n AS (SELECT count(*) AS total FROM transaction_log)
SELECT customer_id, count(*) AS row_count, count(*)::DOUBLE / max(n.total) AS share
FROM transaction_log, n GROUP BY customer_id
HAVING count(*)::DOUBLE / max(n.total) >= 0.01
