"""Jobs over landed tab-separated step metric lines: width report, typed parse, bottlenecks.

Lines are cut with Spark's native ``split`` and typed with ``try_cast``; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.sources.ingest import text_fields
from warehouse_etl.sources.tables import read_table

WIDTH = 13
STEP_FIELDS = [
    ("run_id", "bigint"),
    ("log_ts", "timestamp_ntz"),
    ("trans_name", "string"),
    ("step_name", "string"),
    ("step_copy", "int"),
    ("lines_read", "bigint"),
    ("lines_written", "bigint"),
    ("lines_updated", "bigint"),
    ("lines_input", "bigint"),
    ("lines_output", "bigint"),
    ("lines_rejected", "bigint"),
    ("errors", "int"),
    ("duration_ms", "bigint"),
]


def step_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "step_lines").dropDuplicates(["file_name", "line_no"])


def _number(text: Column, sql_type: str) -> Column:
    """Optional '-' and ASCII digits within range, after removing surrounding spaces; else NULL."""
    s = F.trim(text)
    return F.when(s.rlike(r"^-?[0-9]+\z"), s.try_cast(sql_type))


def _local_timestamp(text: Column) -> Column:
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), text.try_cast("timestamp_ntz")
    )


def parse_step_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed step metric rows from landed lines with 13 fields, header lines skipped."""
    lines = step_lines(spark, data_dir).select("file_name", "line_no", text_fields(F.col("line")).alias("f"))
    kept = lines.where((F.size("f") == WIDTH) & (F.col("f")[0] != "run_id"))
    cols = []
    for i, (name, sql_type) in enumerate(STEP_FIELDS):
        raw = F.col("f")[i]
        if sql_type == "string":
            cols.append(raw.alias(name))
        elif sql_type == "timestamp_ntz":
            cols.append(_local_timestamp(raw).alias(name))
        else:
            cols.append(_number(raw, sql_type).alias(name))
    return kept.select("file_name", "line_no", *cols)


def tsv_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: line widths, blanks, header, CRLF, and whether a positional load takes it."""
    lines = step_lines(spark, data_dir)
    text = F.regexp_replace("line", r"\r\z", "")
    n = F.size(F.split(text, "\t", -1))
    blank = text == ""
    report = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when(n == WIDTH, 1)).alias("width_ok"),
        F.count(F.when(~blank & (n != WIDTH), 1)).alias("other_width"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").startswith("run_id\t"))), F.lit(False)).alias("has_header"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.min("arrived_at").alias("arrived_at"),
    )
    return report.select(
        "file_name",
        "lines",
        "blank_lines",
        "width_ok",
        "other_width",
        "has_header",
        "crlf",
        (F.col("width_ok") == F.col("lines")).alias("loadable"),
        "arrived_at",
    )


def step_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slowest step of each run, its share of the run's step time, and the run's step count."""
    rows = parse_step_lines(spark, data_dir).where(
        F.col("run_id").isNotNull() & F.col("duration_ms").isNotNull()
    )
    # bitwise NOT orders longs in reverse without the overflow negation has at the minimum value
    order = F.struct(
        F.bitwise_not(F.col("duration_ms")).alias("d"),
        F.col("step_name").cast("binary").alias("s"),
        "step_copy",
        "file_name",
        "line_no",
    )
    best = rows.groupBy("run_id").agg(
        F.min_by(F.struct("step_name", "step_copy", "duration_ms"), order).alias("b"),
        F.sum("duration_ms").alias("total"),
        F.count(F.lit(1)).alias("steps"),
    )
    return best.select(
        "run_id",
        "b.step_name",
        "b.step_copy",
        "b.duration_ms",
        F.when(F.col("total") != 0, F.col("b.duration_ms") / F.col("total")).alias("share"),
        "steps",
    )


def orphan_step_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed step lines whose run id is missing or unknown to the run log."""
    runs = read_table(spark, data_dir, "run_log").select("run_id").where(F.col("run_id").isNotNull()).distinct()
    return (
        parse_step_lines(spark, data_dir)
        .join(runs, "run_id", "left_anti")
        .select("file_name", "line_no", "run_id", "trans_name", "step_name")
    )
