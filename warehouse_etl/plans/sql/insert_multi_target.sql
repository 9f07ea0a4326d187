WITH x AS (SELECT log_id, run_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, log_ts FROM run_log)
SELECT 'run_start' AS target, * FROM x WHERE status = 'start'
UNION ALL SELECT 'run_final' AS target, * FROM x WHERE status IN ('end', 'error', 'stop')
