SELECT j.job_id, j.job_name, j.layer, f.failed_runs FROM etl_jobs j JOIN (
  SELECT job_id, count(DISTINCT run_id) AS failed_runs FROM run_log
  WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'error' GROUP BY job_id) f ON f.job_id = j.job_id
