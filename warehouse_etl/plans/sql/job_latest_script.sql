SELECT job_id, script_id, version, file_name, updated_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY version DESC, updated_at DESC, script_id DESC) AS rn,
         count(*) OVER (PARTITION BY job_id) AS versions
  FROM sql_scripts WHERE job_id IS NOT NULL) WHERE rn = 1
