WITH single AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at
                                 ORDER BY CASE WHEN active THEN 0 WHEN NOT active THEN 1 ELSE 2 END, customer_name ASC NULLS FIRST) AS rn
    FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
compared AS (
  SELECT *, row_number() OVER w AS nth, lag(customer_name) OVER w AS name_before, lag(active) OVER w AS active_before
  FROM single WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST)),
starts AS (
  SELECT * FROM compared
  WHERE nth = 1 OR customer_name IS DISTINCT FROM name_before OR active IS DISTINCT FROM active_before)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version, customer_name, active, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(nth) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST)
