SELECT log_id, run_id, status, log_ts, nullif(run_date, '') AS run_date FROM run_log
WHERE run_date IS NULL OR run_date NOT IN ('2026-03-10', '2026-03-11', '2026-03-12')
UNION ALL
SELECT log_id, run_id, status, log_ts, run_date FROM (SELECT DISTINCT ON (log_id) * FROM run_log
  WHERE run_date IN ('2026-03-10', '2026-03-11', '2026-03-12'))
