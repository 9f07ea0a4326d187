SELECT log_id, run_id, parent_run_id, job_id, job_name, channel_id, status, host, start_ts, end_ts, log_ts,
  lines_read, lines_written, lines_updated, lines_input, lines_output, lines_rejected, errors, log_text,
  nullif(run_date, '') AS run_date
FROM run_log
