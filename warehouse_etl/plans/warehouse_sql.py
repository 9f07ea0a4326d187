"""SQL jobs over the order warehouse, run through the job runner.

Each job is a multi-statement script: it exposes the landed order tables as views
(``$dir$`` is the folder holding them), then filters, joins, aggregates, windows or rewrites
tables with plain Spark SQL, and returns its last result. They exercise what SQL job authors
rely on: Catalyst plans the joins, pushes filters into the scans and picks broadcast or
sort-merge joins by size. Money columns are summed as DECIMAL(18, 2), so totals are exact and do
not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warehouse_etl.operators.jobs import run_job
from warehouse_etl.session import target_database

# Tables the jobs read, exposed as temporary views named after them.
VIEWS = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events")


def _views(names) -> str:
    return "\n".join(
        f"CREATE OR REPLACE TEMPORARY VIEW {n} AS SELECT * FROM parquet.`$dir$/{n}.parquet`;" for n in names
    )


def _run(spark: SparkSession, data_dir: str, tables, body: str, **variables) -> DataFrame:
    script = _views(tables) + "\n" + body
    result = run_job(spark, script, {"dir": data_dir.rstrip("/"), **variables})
    return result.results[-1]


FILTER_PROJECT = """
SELECT p_partkey, upper(p_brand) AS brand, CAST(p_size AS BIGINT) AS size,
       CASE WHEN p_retailprice >= 1500 THEN 'premium'
            WHEN p_retailprice >= 1000 THEN 'standard'
            ELSE 'budget' END AS price_band
FROM part
WHERE p_type IN ('ECONOMY', 'PROMO', 'SMALL')
  AND p_size BETWEEN 5 AND 30
  AND p_name LIKE '%ring%'
  AND p_brand IS NOT NULL
"""


def sql_filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan, filter (IN, BETWEEN, LIKE, null test) and project with CASE and CAST."""
    return _run(spark, data_dir, ["part"], FILTER_PROJECT)


JOIN_EQUI = """
CREATE OR REPLACE TEMPORARY VIEW done_orders AS
  SELECT o_orderkey, o_custkey, o_totalprice FROM orders WHERE o_orderstatus = 'F';
CREATE OR REPLACE TEMPORARY VIEW building AS
  SELECT c_custkey, c_nationkey FROM customer WHERE c_mktsegment = 'BUILDING';
SELECT 'inner' AS kind, count(*) AS row_count, CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
  FROM done_orders o JOIN building c ON o.o_custkey = c.c_custkey
UNION ALL
SELECT 'left', count(*), CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) FROM done_orders o LEFT JOIN building c ON o.o_custkey = c.c_custkey
UNION ALL
SELECT 'right', count(*), CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) FROM done_orders o RIGHT JOIN building c ON o.o_custkey = c.c_custkey
UNION ALL
SELECT 'full', count(*), CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) FROM done_orders o FULL JOIN building c ON o.o_custkey = c.c_custkey
UNION ALL
SELECT 'region_nation', count(*), CAST(sum(CAST(c_acctbal AS DECIMAL(18, 2))) AS DOUBLE)
  FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
  WHERE r.r_name = 'ASIA'
"""


def sql_join_equi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner, left, right and full equi-joins, and a three-way dimension join."""
    return _run(spark, data_dir, ["orders", "customer", "nation", "region"], JOIN_EQUI)


JOIN_SEMI_ANTI = """
CREATE OR REPLACE TEMPORARY VIEW urgent AS
  SELECT o_custkey FROM orders WHERE o_orderpriority = '1-URGENT' AND o_orderstatus = 'O';
SELECT c_mktsegment, 'with_urgent_open' AS kind, count(*) AS customers
  FROM customer LEFT SEMI JOIN urgent ON c_custkey = o_custkey GROUP BY c_mktsegment
UNION ALL
SELECT c_mktsegment, 'without_urgent_open', count(*)
  FROM customer LEFT ANTI JOIN urgent ON c_custkey = o_custkey GROUP BY c_mktsegment
"""


def sql_join_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with and without an urgent open order (semi and anti joins)."""
    return _run(spark, data_dir, ["customer", "orders"], JOIN_SEMI_ANTI)


JOIN_THETA = """
SELECT o.o_orderpriority,
       count(*) AS lines,
       count(CASE WHEN l.l_shipdate < o.o_orderdate + INTERVAL 30 DAYS THEN 1 END) AS shipped_within_30d
FROM lineitem l JOIN orders o
  ON l.l_orderkey = o.o_orderkey
 AND l.l_shipdate BETWEEN o.o_orderdate AND o.o_orderdate + INTERVAL 120 DAYS
GROUP BY o.o_orderpriority
UNION ALL
SELECT band, count(*), NULL
FROM orders JOIN VALUES ('small', 0, 50000), ('medium', 50000, 200000), ('large', 200000, 1e12) AS bands(band, low, high)
  ON o_totalprice >= low AND o_totalprice < high
GROUP BY band
"""


def sql_join_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins without or beyond equality: lines shipped within a window of their order, and orders by price band."""
    return _run(spark, data_dir, ["lineitem", "orders"], JOIN_THETA)


AGGREGATE = """
SELECT l_returnflag, l_linestatus,
       count(*) AS lines,
       sum(l_quantity) AS qty,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(18, 2)) * (1 - CAST(l_discount AS DECIMAL(18, 2)))) AS DOUBLE) AS net_revenue,
       CAST(sum(CAST(l_discount AS DECIMAL(18, 2))) AS DOUBLE) / count(l_discount) AS avg_discount,
       count(DISTINCT l_orderkey) AS orders,
       max(l_shipdate) AS last_ship
FROM lineitem
GROUP BY l_returnflag, l_linestatus
HAVING count(*) > 10
"""


def sql_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped and distinct aggregates with HAVING."""
    return _run(spark, data_dir, ["lineitem"], AGGREGATE)


GROUPING_SETS = """
SELECT CAST(grouping(o_orderstatus) AS INT) AS g_status, CAST(grouping(o_orderpriority) AS INT) AS g_priority,
       o_orderstatus, o_orderpriority, count(*) AS orders, CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM orders
GROUP BY GROUPING SETS ((o_orderstatus, o_orderpriority), (o_orderstatus), (o_orderpriority), ())
"""


def sql_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals by order status and priority with grouping sets."""
    return _run(spark, data_dir, ["orders"], GROUPING_SETS)


WINDOW = """
SELECT o_custkey, o_orderkey, o_orderdate,
       row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey, o_totalprice, o_orderstatus, o_orderpriority) AS order_no,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey, o_totalprice, o_orderstatus, o_orderpriority
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey, o_totalprice, o_orderstatus, o_orderpriority
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
         / count(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey, o_totalprice, o_orderstatus, o_orderpriority
                                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_last3,
       count(*) OVER (PARTITION BY o_custkey ORDER BY o_orderdate
                      RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND CURRENT ROW) AS orders_past_year,
       rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS price_rank,
       lag(o_orderkey) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey, o_totalprice, o_orderstatus, o_orderpriority) AS previous_order
FROM orders
"""


def sql_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking and analytic functions with row and range frames, per customer (money as DECIMAL)."""
    return _run(spark, data_dir, ["orders"], WINDOW)


TOP_K = """
SELECT c.c_custkey, c.c_name, sum(o.o_totalprice) AS revenue
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey, c.c_name
ORDER BY revenue DESC, c.c_custkey
LIMIT 10
"""


def sql_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most order value (sort and limit)."""
    return _run(spark, data_dir, ["orders", "customer"], TOP_K)


SET_OPS = """
CREATE OR REPLACE TEMPORARY VIEW building_keys AS SELECT c_custkey AS k FROM customer WHERE c_mktsegment = 'BUILDING';
CREATE OR REPLACE TEMPORARY VIEW urgent_keys AS SELECT o_custkey AS k FROM orders WHERE o_orderpriority = '1-URGENT';
SELECT 'union' AS op, count(*) AS keys FROM (SELECT k FROM building_keys UNION SELECT k FROM urgent_keys)
UNION ALL SELECT 'union_all', count(*) FROM (SELECT k FROM building_keys UNION ALL SELECT k FROM urgent_keys)
UNION ALL SELECT 'intersect', count(*) FROM (SELECT k FROM building_keys INTERSECT SELECT k FROM urgent_keys)
UNION ALL SELECT 'except', count(*) FROM (SELECT k FROM building_keys EXCEPT SELECT k FROM urgent_keys)
UNION ALL SELECT 'distinct', count(*) FROM (SELECT DISTINCT k FROM urgent_keys)
"""


def sql_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union, intersect, except and distinct over customer keys."""
    return _run(spark, data_dir, ["customer", "orders"], SET_OPS)


SUBQUERY = """
WITH rich AS (
  SELECT * FROM customer WHERE c_acctbal > (SELECT avg(c_acctbal) FROM customer)
)
SELECT c_mktsegment, count(*) AS customers
FROM rich r
WHERE r.c_nationkey IN (SELECT n_nationkey FROM nation n JOIN region g ON n.n_regionkey = g.r_regionkey
                        WHERE g.r_name IN ('ASIA', 'EUROPE'))
  AND EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = r.c_custkey AND o.o_orderpriority = '1-URGENT')
GROUP BY c_mktsegment
"""


def sql_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """A CTE with scalar, IN and correlated EXISTS subqueries."""
    return _run(spark, data_dir, ["customer", "nation", "region", "orders"], SUBQUERY)


SCALAR = """
SELECT date_format(o_orderdate, 'yyyy-MM') AS month,
       CAST(regexp_extract(o_orderpriority, '^([0-9])', 1) AS INT) AS priority_no,
       upper(substr(o_orderpriority, 3)) AS priority_name,
       count(*) AS orders,
       sum(o_totalprice) AS revenue,
       max(datediff(date_add(CAST(o_orderdate AS DATE), 30), CAST(o_orderdate AS DATE))) AS horizon_days,
       min(abs(o_totalprice - 100000)) AS closest_to_100k,
       max(length(concat(o_orderstatus, '-', o_orderpriority))) AS label_len
FROM orders
GROUP BY 1, 2, 3
"""


def sql_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """String, date and math functions in a monthly order summary."""
    return _run(spark, data_dir, ["orders"], SCALAR)


NESTED = """
CREATE OR REPLACE TEMPORARY VIEW shaped AS
SELECT event_type,
       named_struct('user', user_id, 'k', CAST(get_json_object(props, '$.k') AS INT)) AS info,
       array(value, value * 2) AS vals,
       map('value', value) AS m
FROM events;
SELECT event_type, count(*) AS n, sum(v) AS total, max(info.k) AS max_k, sum(m['value']) AS map_total
FROM shaped LATERAL VIEW explode(vals) t AS v
GROUP BY event_type
"""


def sql_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Struct, array, map and JSON functions with LATERAL VIEW explode."""
    return _run(spark, data_dir, ["events"], NESTED)


CREATE = """
CREATE DATABASE IF NOT EXISTS $db$;
CREATE TABLE $db$.nation_revenue USING parquet AS
  SELECT n.n_name, count(*) AS orders, sum(o.o_totalprice) AS revenue
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
  GROUP BY n.n_name;
ALTER TABLE $db$.nation_revenue ADD COLUMNS (note STRING);
CREATE OR REPLACE VIEW $db$.top_nations AS SELECT n_name, revenue FROM $db$.nation_revenue WHERE revenue > 0;
CREATE OR REPLACE TEMPORARY VIEW scratch_view AS SELECT 1 AS x;
DROP VIEW scratch_view;
SELECT t.n_name, t.revenue, r.orders, r.note FROM $db$.top_nations t JOIN $db$.nation_revenue r ON t.n_name = r.n_name
"""


def sql_create(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """Create a database, a table from a query, alter it, create and drop views."""
    db = target_database(spark, db, "sqljobs")
    return _run(spark, data_dir, ["orders", "customer", "nation"], CREATE, db=db)


INSERT = """
CREATE TABLE $db$.orders_by_status (o_orderkey BIGINT, o_totalprice DOUBLE, o_orderpriority STRING, o_orderstatus STRING)
  USING parquet PARTITIONED BY (o_orderstatus);
INSERT INTO $db$.orders_by_status PARTITION (o_orderstatus = 'F')
  SELECT o_orderkey, o_totalprice, o_orderpriority FROM orders WHERE o_orderstatus = 'F';
INSERT INTO $db$.orders_by_status
  SELECT o_orderkey, o_totalprice, o_orderpriority, o_orderstatus FROM orders WHERE o_orderstatus IS DISTINCT FROM 'F';
INSERT OVERWRITE $db$.orders_by_status PARTITION (o_orderstatus = 'P')
  SELECT o_orderkey, o_totalprice, o_orderpriority FROM orders WHERE o_orderstatus = 'P' AND o_orderpriority = '1-URGENT';
CREATE TABLE $db$.urgent_orders (o_orderkey BIGINT) USING parquet;
CREATE TABLE $db$.low_orders (o_orderkey BIGINT) USING parquet;
FROM orders
  INSERT INTO $db$.urgent_orders SELECT o_orderkey WHERE o_orderpriority = '1-URGENT'
  INSERT INTO $db$.low_orders SELECT o_orderkey WHERE o_orderpriority = '5-LOW';
SELECT o_orderstatus AS part, count(*) AS row_count, sum(o_totalprice) AS revenue
  FROM $db$.orders_by_status GROUP BY o_orderstatus
UNION ALL SELECT 'urgent', count(*), NULL FROM $db$.urgent_orders
UNION ALL SELECT 'low', count(*), NULL FROM $db$.low_orders
"""


def sql_insert(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """INSERT INTO and INSERT OVERWRITE with static and dynamic partitions, and a multi-insert."""
    db = target_database(spark, db, "sqljobs")
    return _run(spark, data_dir, ["orders"], INSERT, db=db)


CATALOG = """
CREATE TABLE $db$.order_status_parts USING parquet PARTITIONED BY (o_orderstatus) AS
  SELECT o_orderkey, o_totalprice, o_orderstatus FROM orders;
SHOW DATABASES;
SHOW TABLES IN $db$;
DESCRIBE TABLE $db$.order_status_parts;
EXPLAIN SELECT count(*) FROM $db$.order_status_parts WHERE o_orderstatus = 'F';
SHOW PARTITIONS $db$.order_status_parts
"""


def sql_catalog(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """Inspect databases, tables, columns, plans and partitions through SQL."""
    db = target_database(spark, db, "sqljobs")
    return _run(spark, data_dir, ["orders"], CATALOG, db=db)
