SELECT active, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_ids FROM customers GROUP BY active
