WITH RECURSIVE ids AS (SELECT DISTINCT job_id FROM etl_jobs),
e AS (SELECT DISTINCT u.up AS src, j.job_id AS dst FROM etl_jobs j, unnest(j.upstream_ids) AS u(up)
      WHERE u.up IN (SELECT job_id FROM ids)),
r(src, dst, hops) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.src, e.dst, r.hops + 1 FROM r JOIN e ON r.dst = e.src WHERE r.hops < (SELECT count(*) FROM ids))
SELECT src AS job_id, dst AS downstream_id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY src, dst
