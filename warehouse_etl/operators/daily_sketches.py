"""Distinct counts over any range of days from small daily summaries.

Each day's values are summarized once into a HyperLogLog sketch of a fixed greatest size and stored.
Sketches can be merged, so a range of days is answered from a row per day, without the days' own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.operators.tables import check_target, overwrite_partitions
from warehouse_etl.session import ensure_database

#: 2^14 registers: 16 KB at most, and a standard error of 0.8 % after merging.
SKETCH_BITS = 14


def summarize_days(rows: DataFrame, table: str, *, day: str, value: str) -> str:
    """Store one sketch of the distinct ``value`` of each ``day`` in ``rows``; returns the table.

    Days that ``rows`` holds are replaced, so a day can be summarized again; all others stay. Rows
    whose day or value is null do not count.
    """
    check_target(table)
    spark = rows.sparkSession
    ensure_database(spark, table.partition(".")[0])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (summary BINARY, day DATE) USING parquet PARTITIONED BY (day)")
    counted = rows.select(F.col(value).alias("value"), F.col(day).alias("day")).dropna()
    sketches = counted.groupBy("day").agg(F.hll_sketch_agg("value", F.lit(SKETCH_BITS)).alias("summary"))
    return overwrite_partitions(spark, sketches, table)


def distinct_between(spark: SparkSession, table: str, first: object, last: object) -> float:
    """Estimated distinct values from day ``first`` to day ``last``, both included."""
    days = spark.table(table).where(F.col("day").between(F.lit(first), F.lit(last)))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("summary"))).first()[0] or 0)


def trailing_distinct(summaries: DataFrame, spans: Sequence[int]) -> DataFrame:
    """``(day, window_days, estimate)`` for each summarized day and each span of days ending with it."""
    windows = F.explode(F.array(*map(F.lit, spans))).alias("window_days")
    ahead = F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)).alias("ahead")
    served = summaries.select("day", "summary", windows).select("*", ahead)
    served = served.select(F.date_add("day", F.col("ahead")).alias("day"), "window_days", "summary")
    merged = served.groupBy("day", "window_days").agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double").alias("estimate"))
    return merged.join(summaries.select("day"), "day", "left_semi")
