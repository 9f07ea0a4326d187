WITH d AS (SELECT DISTINCT ON (file_name, line_no) * FROM step_lines),
x AS (SELECT file_name, line_no, arrived_at, line, regexp_replace(line, '\r$', '') AS t FROM d)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE t = '') AS blank_lines,
  count(*) FILTER (WHERE len(string_split(t, chr(9))) = 13) AS width_ok,
  count(*) FILTER (WHERE t <> '' AND len(string_split(t, chr(9))) <> 13) AS other_width,
  coalesce(bool_or(line_no = 1 AND starts_with(line, 'run_id' || chr(9))), false) AS has_header,
  bool_or(ends_with(line, chr(13))) AS crlf,
  count(*) FILTER (WHERE len(string_split(t, chr(9))) = 13) = count(*) AS loadable,
  min(arrived_at) AS arrived_at
FROM x GROUP BY file_name
