WITH RECURSIVE ids AS (SELECT DISTINCT job_id FROM etl_jobs),
e AS (SELECT DISTINCT u.up AS src, j.job_id AS dst FROM etl_jobs j, unnest(j.upstream_ids) AS u(up)
      WHERE u.up IN (SELECT job_id FROM ids)),
r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src),
cyc AS (SELECT src AS node FROM r WHERE src = dst),
m AS (SELECT a.src AS node, a.dst AS other FROM r a JOIN r b ON a.src = b.dst AND a.dst = b.src)
SELECT node AS job_id, min(other) AS group_id, CAST(count(DISTINCT other) AS INTEGER) AS size
FROM m WHERE node IN (SELECT node FROM cyc) GROUP BY node
