SELECT job_id, job_name, layer FROM etl_jobs WHERE layer = 'ods'
