WITH l AS (
  SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st FROM run_log
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY log_ts DESC, log_id DESC) AS rn FROM l) WHERE rn = 1
), fin AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY log_ts DESC, log_id DESC) AS rn
                 FROM l WHERE st IN ('end', 'error', 'stop')) WHERE rn = 1
), starts AS (
  SELECT run_id, min(start_ts) AS start_ts FROM run_log GROUP BY run_id
), hosts AS (
  SELECT run_id, host FROM (SELECT run_id, host, row_number() OVER (PARTITION BY run_id ORDER BY log_ts DESC, log_id DESC) AS rn
                            FROM run_log WHERE host IS NOT NULL) WHERE rn = 1
), runs AS (
  SELECT la.run_id, la.job_id, la.run_date, la.parent_run_id, la.job_name, h.host,
         f.run_id IS NOT NULL AS has_final, coalesce(f.st, 'open') AS outcome, s.start_ts, f.end_ts,
         f.lines_read, f.lines_written, f.lines_rejected,
         date_diff('microsecond', s.start_ts, f.end_ts) / 1000000.0 AS duration_s,
         date_diff('microsecond', s.start_ts, f.end_ts) AS duration_us
  FROM latest la JOIN starts s ON s.run_id = la.run_id
  LEFT JOIN fin f ON f.run_id = la.run_id
  LEFT JOIN hosts h ON h.run_id = la.run_id
)
SELECT job_id, run_date, count(*) AS runs,
  count(*) FILTER (WHERE outcome = 'end') AS succeeded, count(*) FILTER (WHERE outcome = 'error') AS failed,
  count(*) FILTER (WHERE outcome = 'stop') AS stopped, count(*) FILTER (WHERE outcome = 'open') AS open,
  CAST(sum(duration_us) AS DOUBLE) / count(duration_us) / 1000000.0 AS avg_duration_s, CAST(coalesce(sum(lines_written), 0) AS BIGINT) AS rows_written
FROM runs GROUP BY job_id, run_date
