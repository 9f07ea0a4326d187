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
, r AS (SELECT * FROM runs WHERE has_final AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts),
hours AS (SELECT DISTINCT h FROM r, range(date_trunc('hour', r.start_ts), r.end_ts, INTERVAL 1 HOUR) AS t(h)),
inst AS (
  SELECT hours.h, x.t FROM hours, (SELECT start_ts AS t FROM r UNION SELECT end_ts FROM r) x
  WHERE x.t >= hours.h AND x.t < hours.h + INTERVAL 1 HOUR
  UNION SELECT h, h FROM hours)
SELECT h AS hour_start,
  CAST((SELECT max(c) FROM (SELECT i.t, (SELECT count(*) FROM r WHERE r.start_ts <= i.t AND i.t < r.end_ts) AS c FROM inst i WHERE i.h = hours.h)) AS INTEGER) AS peak,
  (SELECT count(*) FROM r WHERE r.start_ts < hours.h + INTERVAL 1 HOUR AND r.end_ts > hours.h) AS runs
FROM hours
