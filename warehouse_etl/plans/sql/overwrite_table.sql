SELECT job_id, job_name, enabled, target_table, upstream_ids, updated_at FROM etl_jobs WHERE enabled
