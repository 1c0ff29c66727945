WITH runs AS (SELECT DISTINCT run_id, status, started_at, CASE WHEN regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN timezone('UTC', try_strptime(CASE WHEN length(batch_date) = 10 THEN batch_date || ' 00:00:00'
                                            ELSE substr(batch_date, 1, 10) || ' ' || substr(batch_date, 12) END,
                                       '%Y-%m-%d %H:%M:%S')) END AS batch_start FROM job_runs),
valid AS (SELECT * FROM runs WHERE batch_start IS NOT NULL),
groups AS (SELECT batch_start, count(DISTINCT run_id) AS attempts FROM valid GROUP BY batch_start
           HAVING NOT bool_or(upper(status) = 'SUCCEEDED')),
last AS (SELECT batch_start, upper(status) AS last_status, started_at AS last_started_at FROM (
           SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY started_at DESC, run_id DESC) AS rn FROM valid)
         WHERE rn = 1)
SELECT g.batch_start, g.attempts, l.last_status, l.last_started_at FROM groups g JOIN last l ON g.batch_start = l.batch_start
