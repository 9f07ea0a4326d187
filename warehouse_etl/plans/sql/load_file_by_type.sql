SELECT job_id, source_type,
  CASE WHEN lower(source_type) IN ('json', 'jsonfile') THEN 'json'
       WHEN lower(source_type) IN ('text', 'txt', 'txtfile', 'textfile') THEN 'text' END AS loader,
  coalesce(lower(source_type) IN ('json', 'jsonfile', 'text', 'txt', 'txtfile', 'textfile'), false) AS accepted,
  CASE WHEN source_path IS NULL THEN NULL WHEN starts_with(source_path, 'file:///') THEN 'file_uri'
       WHEN contains(source_path, '://') THEN 'other_uri' ELSE 'bare' END AS path_kind
FROM etl_jobs
