SELECT log_id, run_id, job_id, regexp_replace(job_name, '^\s+|\s+$', '', 'g') AS job_name, st AS status,
  st IN ('end', 'error', 'stop') AS is_final, log_ts, CAST(log_ts AS DATE) AS log_day,
  coalesce(st IN ('end', 'error', 'stop') AND end_ts IS NOT NULL AND log_ts > end_ts + INTERVAL 1 HOUR, false) AS late,
  lines_read, lines_written, lines_rejected
FROM (SELECT DISTINCT ON (log_id) *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st
      FROM run_log WHERE status IS NOT NULL)
