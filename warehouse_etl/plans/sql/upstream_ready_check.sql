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
, e AS (
  SELECT DISTINCT j.job_id, u.up AS up_id FROM etl_jobs j, unnest(j.upstream_ids) AS u(up)
  WHERE u.up IN (SELECT job_id FROM etl_jobs)),
r AS (SELECT * FROM runs WHERE job_id IN (SELECT job_id FROM etl_jobs)),
ok AS (SELECT * FROM runs WHERE outcome = 'end' AND end_ts IS NOT NULL)
SELECT r.run_id, r.job_id, CAST(count(DISTINCT e.up_id) AS INTEGER) AS upstreams,
  CAST(count(DISTINCT e.up_id) FILTER (WHERE EXISTS (SELECT 1 FROM ok WHERE ok.job_id = e.up_id AND ok.run_date = r.run_date AND ok.end_ts <= r.start_ts)) AS INTEGER) AS ready_upstreams,
  count(DISTINCT e.up_id) = count(DISTINCT e.up_id) FILTER (WHERE EXISTS (SELECT 1 FROM ok WHERE ok.job_id = e.up_id AND ok.run_date = r.run_date AND ok.end_ts <= r.start_ts)) AS ready
FROM r LEFT JOIN e ON e.job_id = r.job_id GROUP BY r.run_id, r.job_id
