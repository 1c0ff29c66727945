SELECT job_name, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE upper(status) = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE upper(status) = 'FAILED') AS failed,
       count(*) FILTER (WHERE upper(status) = 'STOPPED') AS stopped,
       count(*) FILTER (WHERE upper(status) = 'RUNNING') AS running,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS avg_duration_seconds
FROM (SELECT DISTINCT * FROM job_runs) GROUP BY job_name
