SELECT o_custkey, o_orderkey, o_orderdate,
  CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey NULLS FIRST, o_totalprice NULLS FIRST, o_orderstatus NULLS FIRST, o_orderpriority NULLS FIRST) AS INTEGER) AS order_no,
  CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey NULLS FIRST, o_totalprice NULLS FIRST, o_orderstatus NULLS FIRST, o_orderpriority NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total,
  CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey NULLS FIRST, o_totalprice NULLS FIRST, o_orderstatus NULLS FIRST, o_orderpriority NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
    / count(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey NULLS FIRST, o_totalprice NULLS FIRST, o_orderstatus NULLS FIRST, o_orderpriority NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_last3,
  count(*) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND CURRENT ROW) AS orders_past_year,
  CAST(rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS INTEGER) AS price_rank,
  lag(o_orderkey) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey NULLS FIRST, o_totalprice NULLS FIRST, o_orderstatus NULLS FIRST, o_orderpriority NULLS FIRST) AS previous_order
FROM orders
