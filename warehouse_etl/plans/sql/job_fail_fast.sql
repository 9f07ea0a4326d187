SELECT 1 AS step, 'ok' AS outcome, count(*) AS rows FROM run_log
WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'error'
UNION ALL SELECT 2, 'failed', NULL
UNION ALL SELECT 3, 'skipped', NULL
