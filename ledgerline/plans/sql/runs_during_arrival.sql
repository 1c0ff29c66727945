SELECT t.txn_id, t.ingested_at, r.run_id, r.job_name, r.started_at, r.ended_at
FROM transaction_log t
JOIN (SELECT DISTINCT run_id, job_name, started_at, ended_at FROM job_runs) r
  ON r.started_at <= t.ingested_at AND t.ingested_at < r.ended_at
