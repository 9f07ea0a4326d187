WITH d AS (SELECT DISTINCT ON (log_id) job_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s FROM run_log),
p AS (SELECT job_id,
  count(*) FILTER (WHERE s = 'start') AS start_rows, count(*) FILTER (WHERE s = 'running') AS running_rows,
  count(*) FILTER (WHERE s = 'end') AS end_rows, count(*) FILTER (WHERE s = 'error') AS error_rows,
  count(*) FILTER (WHERE s = 'stop') AS stop_rows,
  count(*) FILTER (WHERE s IS NULL OR s NOT IN ('start', 'running', 'end', 'error', 'stop')) AS other_rows
  FROM d GROUP BY job_id)
SELECT * FROM p WHERE error_rows >= 1 OR other_rows >= 1
