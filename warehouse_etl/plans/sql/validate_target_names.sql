SELECT job_id, target_table, coalesce(len(string_split(target_table, '.')) = 2, false) AS valid,
  CASE WHEN len(string_split(target_table, '.')) = 2 THEN string_split(target_table, '.')[1] END AS db,
  CASE WHEN len(string_split(target_table, '.')) = 2 THEN string_split(target_table, '.')[2] END AS tbl
FROM etl_jobs
