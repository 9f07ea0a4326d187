"""Physical plan checks: pruning reaches the scan, top-k limits early, loaders stay in the JVM."""

import os
import tempfile

from pyspark.sql import functions as F

from warehouse_etl.plans import run_reports
from warehouse_etl.sources.ingest import ingest_json, ingest_text

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_reports_read_only_needed_columns(spark):
    plan = _plan(run_reports.run_durations(spark, data_dir()))
    assert "log_text" not in plan and "channel_id" not in plan


def test_daily_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(run_reports.slowest_runs_top10(spark, data_dir()))
    assert "WindowGroupLimit" in plan


def test_partition_filter_reaches_the_scan(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS plancheck")
    spark.sql("DROP TABLE IF EXISTS plancheck.events")
    folder = tempfile.mkdtemp(prefix="events-json-")
    events = spark.read.parquet(os.path.join(data_dir("sf0.001"), "events.parquet"))
    events.withColumn("dt", F.date_format("ts", "yyyy-MM-dd")).write.mode("overwrite").json(folder)
    ingest_json(spark, folder, "plancheck.events", schema="event_id bigint, event_type string, value double, dt string",
                partition_by="dt")
    q = spark.table("plancheck.events").where("dt BETWEEN '2024-01-01' AND '2024-01-07' AND event_type = 'purchase'")
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan


def test_text_load_has_no_python(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("1\tx\n2\ty\n", encoding="utf-8")
    spark.sql("CREATE DATABASE IF NOT EXISTS plancheck")
    spark.sql("DROP TABLE IF EXISTS plancheck.t")
    ingest_text(spark, str(tmp_path), "plancheck.t", width=2)
    assert sorted(tuple(r) for r in spark.table("plancheck.t").collect()) == [("1", "x"), ("2", "y")]
    lines = spark.read.text(str(tmp_path))
    from warehouse_etl.sources.ingest import text_fields

    plan = _plan(lines.select(text_fields(F.col("value")).alias("f")))
    assert "EvalPython" not in plan


def test_scale_settings_bounds():
    from warehouse_etl.session import scale_settings

    small = scale_settings(1 << 30, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = scale_settings(100 << 40, 8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 100_000
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_bounded_broadcast_measures_bytes(spark):
    from warehouse_etl.session import bounded_broadcast, data_bytes

    df = spark.createDataFrame([(1, "ab", [1, 2]), (2, None, None)], "a bigint, s string, xs array<int>")
    assert data_bytes(df) == 8 + 2 + 32 + 8 + 0 + 0
    small = bounded_broadcast(df)
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    big = bounded_broadcast(df, max_bytes=10)
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()
