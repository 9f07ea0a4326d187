SELECT run_id, job_id, job_name, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, start_ts, end_ts, log_ts,
  lines_read, lines_written, lines_rejected, errors, log_id AS last_log_id
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY log_ts DESC, log_id DESC) AS rn FROM run_log) WHERE rn = 1
