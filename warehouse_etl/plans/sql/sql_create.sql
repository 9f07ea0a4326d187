SELECT n.n_name, sum(o.o_totalprice) AS revenue, count(*) AS orders, CAST(NULL AS VARCHAR) AS note
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name HAVING sum(o.o_totalprice) > 0
