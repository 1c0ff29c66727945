WITH runs AS (
  SELECT DISTINCT run_id, upper(write_mode) AS mode, started_at, ended_at,
         CASE WHEN regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN timezone('UTC', try_strptime(CASE WHEN length(batch_date) = 10 THEN batch_date || ' 00:00:00'
                                                     ELSE substr(batch_date, 1, 10) || ' ' || substr(batch_date, 12) END,
                                                '%Y-%m-%d %H:%M:%S')) END AS batch_start
  FROM job_runs WHERE upper(status) = 'SUCCEEDED' AND upper(write_mode) IN ('OVERWRITE', 'APPEND')
),
replayed AS (
  SELECT *, row_number() OVER (ORDER BY ended_at, run_id) AS turn FROM runs
  WHERE batch_start IS NOT NULL AND ended_at <= TIMESTAMPTZ '2025-06-10 00:00:00+00'
)
SELECT t.customer_id, c.customer_name, t.transaction_date, t.amount,
       CASE t.customer_id WHEN 'C001' THEN 'Gold' WHEN 'C002' THEN 'Silver'
                        WHEN 'C003' THEN 'Bronze' ELSE 'Unknown' END AS customer_category,
       r.started_at AS processing_timestamp, 'PROCESSED' AS status
FROM replayed r
JOIN transaction_log t ON t.transaction_date >= r.batch_start AND t.ingested_at < r.started_at
JOIN customers c ON t.customer_id = c.customer_id
WHERE c.active AND t.amount > 0
  AND r.turn >= (SELECT coalesce(max(turn), 0) FROM replayed WHERE mode = 'OVERWRITE')
