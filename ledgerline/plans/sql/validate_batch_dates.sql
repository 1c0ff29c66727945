SELECT run_id, batch_date, batch_start IS NOT NULL AS is_valid, batch_start FROM (
  SELECT DISTINCT run_id, batch_date, CASE WHEN regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN timezone('UTC', try_strptime(CASE WHEN length(batch_date) = 10 THEN batch_date || ' 00:00:00'
                                            ELSE substr(batch_date, 1, 10) || ' ' || substr(batch_date, 12) END,
                                       '%Y-%m-%d %H:%M:%S')) END AS batch_start FROM job_runs)
