"""Writing DataFrames into catalog tables: append, overwrite, ignore, error; partitioned; any format.

``write_table`` is the one sink behind every loader. Appends match columns by name and Spark
rejects a different column set, format or partitioning, leaving the table as it was. Partitioned
writes can be rebalanced first so each partition value lands in few, evenly sized files; Spark's
adaptive execution splits a partition value that holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = {"append": "append", "overwrite": "overwrite", "ignore": "ignore", "error": "error", "errorifexists": "error"}


def check_target(table: str) -> tuple[str, str]:
    """Split ``db.table``; anything but exactly one dot is rejected before data is touched."""
    if not isinstance(table, str) or table.count(".") != 1:
        raise ValueError(f"target must be named database.table with exactly one dot: {table!r}")
    db, name = table.split(".")
    return db, name


def _partition_columns(partition_by: str | Sequence[str] | None) -> list[str]:
    if not partition_by:
        return []
    if isinstance(partition_by, str):
        return [c.strip() for c in partition_by.split(",") if c.strip()]
    return list(partition_by)


def write_table(
    df: DataFrame,
    table: str,
    *,
    mode: str = "append",
    format: str = "parquet",
    partition_by: str | Sequence[str] | None = None,
    rebalance: bool = False,
) -> str:
    """Write ``df`` to catalog table ``table`` (``db.table``) and return the table name."""
    check_target(table)
    key = (mode or "").strip().lower()
    if key not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    cols = _partition_columns(partition_by)
    if rebalance and cols:
        df = df.hint("rebalance", *cols)
    writer = df.write.mode(WRITE_MODES[key]).format(format)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.saveAsTable(table)
    return table


def store_by_key(df: DataFrame, table: str, *, key: str, buckets: int) -> str:
    """Store ``df`` as ``table``, dealt into ``buckets`` files by ``key`` and sorted by it.

    Tables stored by their keys in equally many buckets are joined and grouped on them without a
    shuffle. An existing table is replaced.
    """
    check_target(table)
    df.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return table


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Replace only the partitions present in ``df``; every other partition stays untouched.

    Uses ``INSERT OVERWRITE`` with dynamic partition overwrite, matching columns by position in
    the table's order (partition columns last).
    """
    check_target(table)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        target_cols = spark.table(table).columns
        df.select(*target_cols).write.insertInto(table, overwrite=True)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return table


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The table's partitions as recorded in the catalog (no data rows are read)."""
    return spark.sql(f"SHOW PARTITIONS {table}")
