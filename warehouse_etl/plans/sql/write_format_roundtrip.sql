SELECT 'parquet' AS format, job_id, job_name, kind, layer, owner, source_type, source_path, target_table, partition_by, write_mode, file_format, sla_minutes, upstream_ids, enabled, updated_at FROM etl_jobs
UNION ALL
SELECT 'orc', job_id, job_name, kind, layer, owner, source_type, source_path, target_table, partition_by, write_mode, file_format, sla_minutes, upstream_ids, enabled, updated_at FROM etl_jobs
UNION ALL
SELECT 'json', job_id, job_name, kind, layer, owner, source_type, source_path, target_table, partition_by, write_mode, file_format, sla_minutes, upstream_ids, enabled, date_trunc('millisecond', updated_at) FROM etl_jobs
