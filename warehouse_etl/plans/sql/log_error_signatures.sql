WITH e AS (SELECT DISTINCT ON (log_id) log_id, run_id, log_ts, log_text FROM run_log
           WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'error' AND log_text IS NOT NULL),
lines AS (SELECT e.log_id, u.i, regexp_replace(u.line, '^\s+|\s+$', '', 'g') AS line
          FROM e, unnest(string_split(e.log_text, chr(10))) WITH ORDINALITY AS u(line, i)),
sig AS (SELECT log_id, arg_min(line, i) AS signature FROM lines
        WHERE regexp_matches(line, '^[A-Za-z0-9_$.]*\.[A-Za-z0-9_$.]*: ') GROUP BY log_id)
SELECT s.signature, count(DISTINCT e.run_id) AS runs, min(e.log_ts) AS first_seen
FROM e LEFT JOIN sig s ON s.log_id = e.log_id GROUP BY s.signature
