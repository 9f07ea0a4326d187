SELECT log_id, lines_written + lines_rejected AS rows_sum, CAST(lines_written + lines_rejected AS VARCHAR) AS rows_sum_text,
  job_name || host AS tag FROM run_log
