"""Whole warehouse builds: key audit before a build, the sales mart, and the daily user totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.operators.jobs import run_job
from warehouse_etl.operators.tables import overwrite_partitions, store_by_key
from warehouse_etl.session import target_database
from warehouse_etl.sources.tables import read_table

FOREIGN_KEYS = [
    ("lineitem.l_orderkey", "orders.o_orderkey"),
    ("lineitem.l_partkey", "part.p_partkey"),
    ("lineitem.l_suppkey", "supplier.s_suppkey"),
    ("orders.o_custkey", "customer.c_custkey"),
    ("events.user_id", "customer.c_custkey"),
    ("customer.c_nationkey", "nation.n_nationkey"),
    ("supplier.s_nationkey", "nation.n_nationkey"),
    ("run_log.job_id", "etl_jobs.job_id"),
    ("run_log.parent_run_id", "run_log.run_id"),
    ("sql_scripts.job_id", "etl_jobs.job_id"),
    ("script_runs.script_id", "sql_scripts.script_id"),
    ("etl_jobs.upstream_ids", "etl_jobs.job_id"),
]


def audit_key(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Count the rows of ``child(key)``, its null keys, and the keys that ``parent(key)`` lacks.

    Rows are counted per key before the join, so a frequent key is one row of it.
    """
    counted = child.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    known = parent.where("key IS NOT NULL").distinct().withColumn("known", F.lit(True))
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return counted.join(known, "key", "left").agg(
        total(F.lit(True)).alias("child_rows"),
        total(F.col("key").isNull()).alias("null_keys"),
        total(orphan).alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null keys and keys without a parent, for every foreign key of the warehouse.

    The elements of a list column count as keys of their own.
    """

    def keys(name: str) -> DataFrame:
        table, column = name.split(".")
        df = read_table(spark, data_dir, table)
        is_list = df.schema[column].dataType.typeName() == "array"
        return df.select((F.explode(column) if is_list else F.col(column)).alias("key"))

    audits = [
        audit_key(keys(child), keys(parent)).select(F.lit(child).alias("child_key"), F.lit(parent).alias("parent_key"), "*")
        for child, parent in FOREIGN_KEYS
    ]
    out = audits[0]
    for audit in audits[1:]:
        out = out.unionByName(audit)
    return out


SALES_MART_JOB = """
CREATE TABLE IF NOT EXISTS $dwd$.order_line (
  l_orderkey BIGINT, o_custkey BIGINT, n_name STRING, region STRING, segment STRING, l_extendedprice DOUBLE, l_discount DOUBLE,
  order_month STRING) USING parquet PARTITIONED BY (order_month);

INSERT OVERWRITE $dwd$.order_line
SELECT /*+ REBALANCE(order_month) */ l.l_orderkey, o.o_custkey, n.n_name, r.r_name, c.c_mktsegment, l.l_extendedprice, l.l_discount,
  date_format(o.o_orderdate, 'yyyy-MM') AS order_month
FROM mart_lineitem l
LEFT JOIN mart_orders o ON l.l_orderkey = o.o_orderkey
LEFT JOIN mart_customer c ON o.o_custkey = c.c_custkey
LEFT JOIN mart_nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN mart_region r ON n.n_regionkey = r.r_regionkey;

CREATE TABLE IF NOT EXISTS $dws$.sales_monthly (
  order_month STRING, region STRING, segment STRING, lines BIGINT, orders BIGINT, customers BIGINT, revenue DOUBLE) USING parquet;

-- one row per order first: an order has one customer, so orders are then counted without a distinct
INSERT OVERWRITE $dws$.sales_monthly
SELECT order_month, region, segment, sum(lines), count(l_orderkey), count(DISTINCT o_custkey), sum(revenue)
FROM (
  SELECT order_month, region, segment, l_orderkey, o_custkey, count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
  FROM $dwd$.order_line GROUP BY order_month, region, segment, l_orderkey, o_custkey)
GROUP BY order_month, region, segment;

SELECT order_month, region, segment, lines, orders, customers, revenue FROM $dws$.sales_monthly
"""


def sales_mart_build(spark: SparkSession, data_dir: str, dwd: str | None = None, dws: str | None = None) -> DataFrame:
    """Join order lines to their orders, customers and regions in a fact table partitioned by month,
    then store monthly sales by region and segment. Lines without a match stay, with nulls."""
    for name in ("lineitem", "orders", "customer", "nation", "region"):
        read_table(spark, data_dir, name).createOrReplaceTempView(f"mart_{name}")
    variables = {"dwd": target_database(spark, dwd, "dwd"), "dws": target_database(spark, dws, "dws")}
    return run_job(spark, SALES_MART_JOB, variables).results[-1]


SALES_MONTHLY_SQL = """
SELECT strftime(o_orderdate, '%Y-%m') AS order_month, r_name AS region, c_mktsegment AS segment, count(*) AS lines,
  count(DISTINCT l_orderkey) AS orders, count(DISTINCT o_custkey) AS customers, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
"""

USER_TOTALS_JOB = """
SELECT user_id, sum(events) AS events, sum(purchases) AS purchases, sum(revenue) AS revenue, max(last_ts) AS last_ts, '$dt$' AS dt
FROM (
  SELECT user_id, events, purchases, revenue, last_ts FROM $table$
  WHERE dt = date_format(date_sub(DATE'$dt$', 1), 'yyyy-MM-dd')
  UNION ALL
  SELECT user_id, 1, CAST(event_type <=> 'purchase' AS INT), CASE WHEN event_type = 'purchase' THEN value END, ts
  FROM user_totals_events
  WHERE user_id IS NOT NULL AND ts >= TIMESTAMP_NTZ'$dt$ 00:00:00' AND ts < TIMESTAMP_NTZ'$dt$ 00:00:00' + INTERVAL 1 DAY)
GROUP BY user_id
"""


def user_totals_backfill(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """Fill the daily table of user totals, day after day: the day before plus the day's own events.

    Each day's job replaces only its own partition, so running a day again changes nothing.
    """
    table = f"{target_database(spark, db, 'dws')}.user_totals"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (user_id BIGINT, events BIGINT, purchases BIGINT, revenue DOUBLE, "
        "last_ts TIMESTAMP_NTZ, dt STRING) USING parquet PARTITIONED BY (dt)"
    )
    events = read_table(spark, data_dir, "events")
    events.createOrReplaceTempView("user_totals_events")
    first, last = events.where("user_id IS NOT NULL").select(F.to_date(F.min("ts")), F.to_date(F.max("ts"))).first()
    for n in range((last - first).days + 1 if first else 0):
        day = run_job(spark, USER_TOTALS_JOB, {"table": table, "dt": str(first + timedelta(days=n))}).results[-1]
        overwrite_partitions(spark, day, table)
    return spark.table(table).select("dt", "user_id", "events", "purchases", "revenue", "last_ts")


USER_TOTALS_SQL = """
WITH e AS (SELECT *, ts::DATE AS day FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM e), (SELECT max(day) FROM e), INTERVAL 1 DAY))::DATE AS d)
SELECT strftime(d, '%Y-%m-%d') AS dt, user_id, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
  sum(value) FILTER (event_type = 'purchase') AS revenue, max(ts) AS last_ts
FROM days JOIN e ON e.day <= d GROUP BY ALL
"""


ROWS_PER_BUCKET = 2_000_000


def fulfilment(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order with its number of lines, returns, shipping dates and net value."""
    count = lambda condition: F.count(F.when(condition, 1))
    per_order = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        count(F.lit(True)).alias("lines"), count(F.col("l_returnflag") == "R").alias("returned_lines"),
        F.min("l_shipdate").alias("first_ship"), F.max("l_shipdate").alias("last_ship"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_value"),
    )
    return orders.join(per_order, "o_orderkey", "left").select(
        "o_orderkey", "o_custkey", "o_orderdate", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("returned_lines", F.lit(0)).alias("returned_lines"), "first_ship", "last_ship",
        F.date_diff("first_ship", "o_orderdate").alias("wait_days"), "net_value",
    )


def order_fulfilment_fact(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """Store orders and order lines by order key and build the fulfilment of each order from them.

    The number of buckets follows the number of lines, so buckets keep their size as tables grow.
    """
    orders, lines = read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    buckets = max(8, -(-lines.count() // ROWS_PER_BUCKET))
    db = target_database(spark, db, "fulfilment")
    by_key = lambda df, name, key: spark.table(store_by_key(df, f"{db}.{name}", key=key, buckets=buckets))
    return fulfilment(by_key(orders, "orders", "o_orderkey"), by_key(lines, "order_lines", "l_orderkey"))
