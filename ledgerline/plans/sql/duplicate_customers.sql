SELECT customer_id, count(*) AS row_count, count(*) FILTER (WHERE active) AS active_rows,
       count(DISTINCT customer_name) AS distinct_names
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
