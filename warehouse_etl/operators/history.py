"""History tables: one row per stretch of days on which a key's attributes stay the same.

A history table takes full snapshots one at a time. It is partitioned by ``valid_to``, so all open
rows lie in one partition and the rows a day closes lie in that day's. A snapshot therefore reads
and rewrites the open rows only, however long the history grows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.operators.tables import check_target, overwrite_partitions
from warehouse_etl.session import cut_lineage, ensure_database

OPEN_END = date(9999, 12, 31)
LAST_DAY = "last_snapshot_day"


def _last_day(spark: SparkSession, table: str) -> date | None:
    value = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == LAST_DAY).first()
    return date.fromisoformat(value["value"]) if value else None


def apply_snapshot(spark: SparkSession, table: str, snapshot: DataFrame, day: date, *, key: str) -> str:
    """Bring history ``table`` up to ``day``, on which ``snapshot`` holds every key that exists, once.

    A key whose attributes differ from its open row (nulls equal each other) has that row closed on
    ``day`` and a new one opened; a key that is gone has its row closed; one that returns gets a new
    row. ``valid_to`` is the first day on which a row no longer holds, or 9999-12-31.

    The latest snapshot can be taken again, also with corrections or after a stopped run: what it
    closed is opened first. Closed rows are written before open ones, so that a stop loses none.
    Earlier days are refused. Snapshots in which a key is null or repeats are refused too.
    """
    check_target(table)
    ensure_database(spark, table.partition(".")[0])
    attributes = [c for c in snapshot.columns if c != key]
    columns = [key, *attributes]
    snapshot = cut_lineage(snapshot)
    if not snapshot.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        raise ValueError(f"the snapshot of {day} has null or repeated values of {key}")
    if not spark.catalog.tableExists(table):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in snapshot.select(*columns).schema)
        spark.sql(f"CREATE TABLE {table} ({fields}, valid_from DATE, is_current BOOLEAN, valid_to DATE) USING parquet PARTITIONED BY (valid_to)")
    last = _last_day(spark, table)
    if last and day < last:
        raise ValueError(f"{table} already holds {last}; the snapshot of {day} comes too late")

    # rows open before this day; after a stopped run one may be both closed and still open
    rows = spark.table(table).where(F.col("valid_to").isin(OPEN_END, day) & (F.col("valid_from") < F.lit(day)))
    before = rows.select(*columns, "valid_from").dropDuplicates([key, "valid_from"])
    old, new = before.alias("old"), snapshot.alias("new")
    same = F.lit(True)
    for name in attributes:
        same = same & F.col(f"old.`{name}`").eqNullSafe(F.col(f"new.`{name}`"))
    both = old.join(new, F.col(f"old.`{key}`") == F.col(f"new.`{key}`"), "full_outer")
    stays = F.col(f"old.`{key}`").isNotNull() & F.col(f"new.`{key}`").isNotNull() & same
    both = cut_lineage(both.select(F.struct("old.*").alias("old"), F.struct("new.*").alias("new"), stays.alias("stays")))

    closed = both.where(~F.col("stays") & F.col(f"old.`{key}`").isNotNull())
    closed = closed.select("old.*", F.lit(False).alias("is_current"), F.lit(day).alias("valid_to"))
    start = F.when(F.col("stays"), F.col("old.valid_from")).otherwise(F.lit(day))
    opened = both.where(F.col(f"new.`{key}`").isNotNull())
    opened = opened.select("new.*", start.alias("valid_from"), F.lit(True).alias("is_current"), F.lit(OPEN_END).alias("valid_to"))

    overwrite_partitions(spark, closed, table)
    if opened.isEmpty():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (valid_to = DATE '{OPEN_END}')")
    else:
        overwrite_partitions(spark, opened, table)
    if closed.isEmpty():  # an earlier run of the same day may have closed rows
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (valid_to = DATE '{day}')")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{LAST_DAY}' = '{day}')")
    return table
