"""Keyed upserts into Parquet catalog tables, keeping each key's latest row.

Parquet tables have no MERGE, so the state table is partitioned by a bucket of the key and each
upsert rewrites only the buckets its batch touches (dynamic partition overwrite). Buckets are
either key ranges or hash buckets; with range buckets and keys that grow over time, such as run
ids, a daily batch touches only the newest few buckets. The merge
keeps, per key, the greatest row by the order columns; that makes it independent of batch order,
idempotent when a batch is replayed, and blind to exact copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.operators.tables import overwrite_partitions
from warehouse_etl.session import cut_lineage, ensure_database

BUCKET = "key_bucket"


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    cols = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return rows.groupBy(key).agg(best.alias("r")).select(key, "r.*")


WIDTH_PROPERTY = "key_bucket_width"
MAX_LISTED_BUCKETS = 1000


def _stored_width(spark: SparkSession, table: str) -> int | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table} ('{WIDTH_PROPERTY}')").collect()
    value = rows[0][1] if rows else None
    return int(value) if value and value.isdigit() else None


def upsert_latest(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    buckets: int = 16,
    by_range: bool = False,
) -> str:
    """Merge ``batch`` into ``table``: per key the row greatest by ``order`` wins.

    With ``by_range`` the table is partitioned by ``floor(key / width)``, where ``width`` is the key
    span of the batch that creates the table (kept as a table property). Keys that grow over time
    then add about one bucket per batch and a batch rewrites only the newest buckets; scattered
    keys fall into a handful of wide buckets. Otherwise keys are hashed into ``buckets``. The
    merged rows are the same either way; only the rewritten share of the table differs.
    """
    latest = latest_per_key(batch, key, order)
    ensure_database(spark, table.split(".")[0])
    exists = spark.catalog.tableExists(table)
    width = None
    if by_range:
        width = _stored_width(spark, table) if exists else None
        if exists and width is None:
            raise ValueError(f"table {table} has no {WIDTH_PROPERTY} property, so its range buckets are unknown")
        if width is None:
            span = latest.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
            width = 1 if span["lo"] is None else max(1, int(span["hi"]) - int(span["lo"]) + 1)
        bucket = F.floor(F.col(key) / F.lit(width)).cast("long")
    else:
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("long")
    incoming = latest.withColumn(BUCKET, bucket)
    if not exists:
        # The width is stored as the empty table is made, so no stop can separate it from the rows.
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in incoming.schema)
        properties = f"TBLPROPERTIES ('{WIDTH_PROPERTY}' = '{width}')" if width is not None else ""
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{BUCKET}`) {properties}")
    incoming = cut_lineage(incoming)
    touched = [r[0] for r in incoming.select(BUCKET).distinct().limit(MAX_LISTED_BUCKETS + 1).collect()]
    if len(touched) <= MAX_LISTED_BUCKETS:
        current = spark.table(table).where(F.col(BUCKET).isin(touched))  # only these partitions are read
    else:
        current = spark.table(table).join(incoming.select(BUCKET).distinct(), BUCKET, "left_semi")
    merged = latest_per_key(
        current.unionByName(incoming.select(*current.columns)).drop(BUCKET), key, order
    ).withColumn(BUCKET, bucket)
    # the merge reads the table it replaces, so it is materialized first
    overwrite_partitions(spark, cut_lineage(merged), table)
    return table
