WITH urgent AS (SELECT o_custkey FROM orders WHERE o_orderpriority = '1-URGENT' AND o_orderstatus = 'O')
SELECT c_mktsegment, 'with_urgent_open' AS kind, count(*) AS customers FROM customer c
  WHERE EXISTS (SELECT 1 FROM urgent u WHERE u.o_custkey = c.c_custkey) GROUP BY c_mktsegment
UNION ALL
SELECT c_mktsegment, 'without_urgent_open', count(*) FROM customer c
  WHERE NOT EXISTS (SELECT 1 FROM urgent u WHERE u.o_custkey = c.c_custkey) GROUP BY c_mktsegment
