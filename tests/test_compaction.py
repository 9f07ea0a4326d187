from collections import Counter

import pytest
from pyspark.sql import functions as F

from warehouse_etl.operators import compaction
from warehouse_etl.operators.compaction import compact_table, table_files

PAIR = 60_000


def landed(spark, table):
    """Made-up rows in many small files, with repeated rows, nulls and values that need quoting."""
    spark.sql("CREATE DATABASE IF NOT EXISTS landing")
    rows = spark.range(6000).select("id", F.when(F.col("id") % 7 > 0, F.sha2(F.col("id").cast("string"), 256)).alias("value"),
                                    F.when(F.col("id") % 5 == 0, "it's=1").when(F.col("id") % 5 < 4, "b").alias("dt"))
    rows = rows.union(rows.where("id % 3 = 0"))
    rows.repartition(20, "id").write.partitionBy("dt").saveAsTable(table)
    return Counter(map(tuple, rows.collect()))


def sizes(spark, table):
    found = {}
    for r in table_files(spark.table(table), ["dt"]).collect():
        found.setdefault(r["dt"], []).append(r["bytes"])
    return found


def test_small_files_are_packed(spark):
    rows = landed(spark, "landing.packed")
    assert all(len(s) > 10 for s in sizes(spark, "landing.packed").values())
    assert compact_table(spark, "landing.packed", min_pair_bytes=PAIR) == 3
    after = sizes(spark, "landing.packed")
    assert all(sum(sorted(s)[:2]) >= PAIR for s in after.values() if len(s) > 1)
    assert Counter(map(tuple, spark.table("landing.packed").collect())) == rows
    assert compact_table(spark, "landing.packed", min_pair_bytes=PAIR) == 0
    assert sizes(spark, "landing.packed") == after


def test_a_stop_midway_keeps_all_rows(spark, monkeypatch):
    rows, point, calls = landed(spark, "landing.stopped"), compaction._point_to, []

    def stops(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        point(*args)

    monkeypatch.setattr(compaction, "_point_to", stops)
    with pytest.raises(RuntimeError):
        compact_table(spark, "landing.stopped", min_pair_bytes=PAIR)
    spark.catalog.refreshTable("landing.stopped")
    assert Counter(map(tuple, spark.table("landing.stopped").collect())) == rows
    monkeypatch.undo()
    compact_table(spark, "landing.stopped", min_pair_bytes=PAIR)
    assert Counter(map(tuple, spark.table("landing.stopped").collect())) == rows


def test_a_task_writes_one_pack(spark):
    landed(spark, "landing.tasks")
    compact_table(spark, "landing.tasks", min_pair_bytes=1 << 30)
    files = [r["file"].rsplit("/", 1)[1] for r in table_files(spark.table("landing.tasks"), ["dt"]).collect()]
    assert len(files) == len({f.split("-")[1] for f in files}) == 3
