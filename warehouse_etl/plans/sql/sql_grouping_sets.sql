SELECT CAST(grouping(o_orderstatus) AS INTEGER) AS g_status, CAST(grouping(o_orderpriority) AS INTEGER) AS g_priority,
  o_orderstatus, o_orderpriority, count(*) AS orders, CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM orders GROUP BY GROUPING SETS ((o_orderstatus, o_orderpriority), (o_orderstatus), (o_orderpriority), ())
