WITH done_orders AS (SELECT o_orderkey, o_custkey, o_totalprice FROM orders WHERE o_orderstatus = 'F'),
building AS (SELECT c_custkey, c_nationkey FROM customer WHERE c_mktsegment = 'BUILDING')
SELECT 'inner' AS kind, count(*) AS row_count, CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) AS revenue FROM done_orders o JOIN building c ON o.o_custkey = c.c_custkey
UNION ALL SELECT 'left', count(*), CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) FROM done_orders o LEFT JOIN building c ON o.o_custkey = c.c_custkey
UNION ALL SELECT 'right', count(*), CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) FROM done_orders o RIGHT JOIN building c ON o.o_custkey = c.c_custkey
UNION ALL SELECT 'full', count(*), CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) FROM done_orders o FULL JOIN building c ON o.o_custkey = c.c_custkey
UNION ALL SELECT 'region_nation', count(*), CAST(sum(CAST(c_acctbal AS DECIMAL(18, 2))) AS DOUBLE) FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
  JOIN region r ON n.n_regionkey = r.r_regionkey WHERE r.r_name = 'ASIA'
