"""Packing the many small files that streams leave in a partitioned table into few large ones.

Whole files are packed together by size, and a partition's rows are written into a new folder beside
the old one. The catalog then points the partition there in one step: readers see all old files or
all new ones, and a job that stops midway leaves every partition whole. Old files stay where they
are, for queries still reading them, and can be cleared once no partition points to their folder.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warehouse_etl.session import bounded_broadcast, cut_lineage

MIN_PAIR_BYTES = 128 << 20


def table_files(table: DataFrame, partitions: list[str]) -> DataFrame:
    """Partition values, path, bytes and number of rows of each file of a table; no column is read for it."""
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
    return table.select(*partitions, *file).groupBy(*partitions, "file", "bytes").agg(F.count(F.lit(1)).alias("n_rows"))


def _packed(files: DataFrame, partitions: list[str], min_pair_bytes: int) -> DataFrame:
    """Files of partitions in which two files are together smaller than ``min_pair_bytes``, with a pack for each."""
    by_size = Window.partitionBy(*partitions).orderBy("bytes", "file")
    before = F.coalesce(F.sum("bytes").over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pair = F.when(F.row_number().over(by_size) == 2, F.col("bytes") + F.lag("bytes").over(by_size))
    rows = files.withColumn("pack", F.floor(before / min_pair_bytes)).withColumn("pair", pair)
    least = F.min("pair").over(Window.partitionBy(*partitions))
    return rows.withColumn("least", least).where(F.col("least") < min_pair_bytes)


def _escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _point_to(spark: SparkSession, table: str, values: dict[str, str | None], folder: str) -> None:
    spec = ", ".join(f"`{name}` = " + ("NULL" if value is None else f"'{_escaped(value)}'") for name, value in values.items())
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{_escaped(folder)}'")


def compact_table(spark: SparkSession, table: str, *, min_pair_bytes: int = MIN_PAIR_BYTES) -> int:
    """Rewrite a partitioned Parquet table until no partition keeps two files smaller than ``min_pair_bytes`` together.

    Rows stay as they are, repeated ones included; partitions that are packed already are not
    touched. Returns how many partitions were rewritten. Nothing else may write to the table
    meanwhile: rows added to a partition after it was read would be left in its old folder.
    """
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if not partitions:
        raise ValueError(f"{table} is not partitioned")
    location = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    rewritten: set[tuple] = set()
    while True:
        rows = spark.table(table)
        # sizes after packing are only known once written, so small results are packed again
        packs = cut_lineage(_packed(table_files(rows, partitions), partitions, min_pair_bytes).select("file", *partitions, "pack"))
        numbered = packs.select(*partitions, "pack").distinct().withColumn("pack_no", F.row_number().over(Window.orderBy(*partitions, "pack")) - 1)
        n = numbered.count()
        if not n:
            return len(rewritten)
        same_pack = [packs[c].eqNullSafe(numbered[c]) for c in [*partitions, "pack"]]
        tasks = packs.join(F.broadcast(numbered), same_pack).select("file", "pack_no")
        root = f"{location.rstrip('/')}/_packed-{uuid.uuid4().hex[:12]}"
        chosen = rows.select("*", F.col("_metadata.file_path").alias("file")).join(bounded_broadcast(tasks), "file")
        # one pack a task, so that a task's memory follows the size of a pack and not that of the table
        chosen.repartitionById(n, "pack_no").select(*rows.columns).write.partitionBy(*partitions).parquet(root)
        written = spark.read.schema(rows.schema).parquet(root)
        folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("folder")
        for row in written.select(*[F.col(p).cast("string").alias(p) for p in partitions], folder).distinct().toLocalIterator():
            values = {name: row[name] for name in partitions}
            _point_to(spark, table, values, unquote(row["folder"]))  # file paths come encoded as in URIs
            rewritten.add(tuple(values.values()))
        spark.catalog.refreshTable(table)
