SELECT job_id, job_name, layer, enabled FROM etl_jobs j
WHERE NOT EXISTS (SELECT 1 FROM run_log l WHERE l.job_id = j.job_id)
