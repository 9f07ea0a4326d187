SELECT o.o_orderpriority, count(*) AS lines,
  count(CASE WHEN l.l_shipdate < o.o_orderdate + INTERVAL 30 DAY THEN 1 END) AS shipped_within_30d
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
 AND l.l_shipdate BETWEEN o.o_orderdate AND o.o_orderdate + INTERVAL 120 DAY
GROUP BY o.o_orderpriority
UNION ALL
SELECT CASE WHEN o_totalprice < 50000 THEN 'small' WHEN o_totalprice < 200000 THEN 'medium' ELSE 'large' END, count(*), NULL
FROM orders WHERE o_totalprice >= 0 GROUP BY 1
