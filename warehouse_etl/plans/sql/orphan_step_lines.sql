WITH parsed AS (
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
             string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM step_lines),
k AS (SELECT * FROM d WHERE len(f) = 13 AND f[1] <> 'run_id'),
n AS (SELECT file_name, line_no, f,
        list_transform(f, lambda x: CASE WHEN regexp_matches(trim(x), '^-?[0-9]+$') THEN trim(x) END) AS g FROM k)
SELECT file_name, line_no, TRY_CAST(g[1] AS BIGINT) AS run_id,
  CASE WHEN regexp_matches(f[2], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(f[2] AS TIMESTAMP) END AS log_ts,
  f[3] AS trans_name, f[4] AS step_name, TRY_CAST(g[5] AS INTEGER) AS step_copy,
  TRY_CAST(g[6] AS BIGINT) AS lines_read, TRY_CAST(g[7] AS BIGINT) AS lines_written, TRY_CAST(g[8] AS BIGINT) AS lines_updated,
  TRY_CAST(g[9] AS BIGINT) AS lines_input, TRY_CAST(g[10] AS BIGINT) AS lines_output, TRY_CAST(g[11] AS BIGINT) AS lines_rejected,
  TRY_CAST(g[12] AS INTEGER) AS errors, TRY_CAST(g[13] AS BIGINT) AS duration_ms
FROM n
)
SELECT file_name, line_no, run_id, trans_name, step_name FROM parsed p
WHERE p.run_id IS NULL OR NOT EXISTS (SELECT 1 FROM run_log l WHERE l.run_id = p.run_id)
