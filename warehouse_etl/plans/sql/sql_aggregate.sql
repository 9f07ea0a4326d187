SELECT l_returnflag, l_linestatus, count(*) AS lines, sum(l_quantity) AS qty,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18, 2)) * (1 - CAST(l_discount AS DECIMAL(18, 2)))) AS DOUBLE) AS net_revenue,
  CAST(sum(CAST(l_discount AS DECIMAL(18, 2))) AS DOUBLE) / count(l_discount) AS avg_discount, count(DISTINCT l_orderkey) AS orders, max(l_shipdate) AS last_ship
FROM lineitem GROUP BY l_returnflag, l_linestatus HAVING count(*) > 10
