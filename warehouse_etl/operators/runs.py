"""Run-log building blocks: status normalization, one row per run, final rows and durations.

An ETL tool logs every run as a ``start`` row, some ``running`` rows and usually one final row
(``end``, ``error`` or ``stop``). Rows can be logged twice (same ``log_id``), statuses come in
any case with stray white space, and final rows may be logged late. Everything here reduces the
raw log with one grouped aggregation keyed by ``run_id``; runs hold a handful of rows each, and
``max_by`` aggregates combine map-side, so a busy job does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINAL_STATUSES = ("end", "error", "stop")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalized_status(c: Column | str = "status") -> Column:
    """Status trimmed and in lower case; null stays null."""
    return F.lower(strip_ws(c))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision, time-zone free."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, independent of session zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)


def ntz_from_micros(us: Column) -> Column:
    """Zone-less timestamp ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", us, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def mean_seconds(us: Column | str) -> Column:
    """Mean of microsecond durations in seconds, from an exact integer sum (order-independent)."""
    us = F.col(us) if isinstance(us, str) else us
    return F.sum(us) / F.count(us) / F.lit(1_000_000.0)


def log_order() -> Column:
    """Order of log rows within a run: by log time, then log id."""
    return F.struct(F.col("log_ts"), F.col("log_id"))


def run_summary(log: DataFrame, *, with_log_rows: bool = False) -> DataFrame:
    """One row per ``run_id`` with its latest row's attributes, its final row and its span.

    Columns: run_id, job_id, run_date, parent_run_id, job_name (as logged), host (latest non-null),
    has_final, outcome (final status or ``open``), start_ts (least), end_ts, lines_read,
    lines_written, lines_rejected (from the final row), duration_s, duration_us (whole
    microseconds, for exact sums and means), and optionally log_rows.
    """
    status = normalized_status("status")
    order = log_order()
    final_order = F.when(status.isin(*FINAL_STATUSES), order)
    aggs = [
        F.max_by(F.struct("job_id", "run_date", "parent_run_id", "job_name"), order).alias("latest"),
        F.max_by(
            F.struct(
                status.alias("outcome"), "end_ts", "lines_read", "lines_written", "lines_rejected"
            ),
            final_order,
        ).alias("final"),
        F.min("start_ts").alias("start_ts"),
        F.max_by("host", F.when(F.col("host").isNotNull(), order)).alias("host"),
    ]
    if with_log_rows:
        aggs.append(F.countDistinct("log_id").alias("log_rows"))
    grouped = log.groupBy("run_id").agg(*aggs)
    cols = [
        "run_id",
        F.col("latest.job_id").alias("job_id"),
        F.col("latest.run_date").alias("run_date"),
        F.col("latest.parent_run_id").alias("parent_run_id"),
        F.col("latest.job_name").alias("job_name"),
        "host",
        F.col("final").isNotNull().alias("has_final"),
        F.coalesce(F.col("final.outcome"), F.lit("open")).alias("outcome"),
        "start_ts",
        F.col("final.end_ts").alias("end_ts"),
        F.col("final.lines_read").alias("lines_read"),
        F.col("final.lines_written").alias("lines_written"),
        F.col("final.lines_rejected").alias("lines_rejected"),
        seconds_between(F.col("start_ts"), F.col("final.end_ts")).alias("duration_s"),
        F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("final.end_ts")).alias("duration_us"),
    ]
    if with_log_rows:
        cols.append("log_rows")
    return grouped.select(*cols)


def finished_runs(log: DataFrame) -> DataFrame:
    """Runs that have a final row."""
    return run_summary(log).where(F.col("has_final"))
