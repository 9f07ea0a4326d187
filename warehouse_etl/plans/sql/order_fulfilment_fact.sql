SELECT o_orderkey, any_value(o_custkey) AS o_custkey, any_value(o_orderdate) AS o_orderdate, count(l_orderkey) AS lines,
  count(*) FILTER (l_returnflag = 'R') AS returned_lines, min(l_shipdate) AS first_ship, max(l_shipdate) AS last_ship,
  date_diff('day', any_value(o_orderdate)::DATE, min(l_shipdate)::DATE) AS wait_days, sum(l_extendedprice * (1 - l_discount)) AS net_value
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY o_orderkey
