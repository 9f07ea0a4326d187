WITH rich AS (SELECT * FROM customer WHERE c_acctbal > (SELECT avg(c_acctbal) FROM customer))
SELECT c_mktsegment, count(*) AS customers FROM rich r
WHERE r.c_nationkey IN (SELECT n_nationkey FROM nation n JOIN region g ON n.n_regionkey = g.r_regionkey WHERE g.r_name IN ('ASIA', 'EUROPE'))
  AND EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = r.c_custkey AND o.o_orderpriority = '1-URGENT')
GROUP BY c_mktsegment
