SELECT j.job_id, j.job_name, count(DISTINCT l.run_id) AS runs, count(*) AS log_rows
FROM run_log l JOIN etl_jobs j ON l.job_id = j.job_id WHERE j.enabled GROUP BY j.job_id, j.job_name
