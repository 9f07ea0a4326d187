"""Interval operators on zone-less timestamps: point-in-interval joins, overlap pairs, concurrency.

Spark has no interval join, and an equi-join on a job id alone would pair every run of a busy
job with every other. Instead each interval is listed under every fixed-width time bucket it
touches and joined on (key, bucket); candidate pairs are then only those close in time, and the
exact condition is checked on them. Bucket width trades duplicated interval rows (long intervals
span many buckets) against candidate pairs (busy buckets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_etl.operators.runs import ntz_from_micros, ntz_micros, seconds_between
from warehouse_etl.session import cut_lineage


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(ntz_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def _buckets_spanned(start: Column, end: Column, seconds: int) -> Column:
    return F.explode(F.sequence(_bucket(start, seconds), _bucket(end, seconds)))


def bucketed_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    point: str,
    start: str,
    end: str,
    keys: Sequence[str],
    bucket_seconds: int = 3600,
    how: str = "inner",
) -> DataFrame:
    """Pairs of a point row and an interval row with equal ``keys`` and start <= point <= end.

    With ``how="left"`` every point row is kept, with NULL interval columns when nothing matches.
    """
    keys = list(keys)
    spans = intervals.where(F.col(end) >= F.col(start)).select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        *[c for c in intervals.columns if c not in keys],
        _buckets_spanned(F.col(start), F.col(end), bucket_seconds).alias("__b_iv"),
    )
    located = points.withColumn("__b", _bucket(F.col(point), bucket_seconds))
    cond = F.col("__b") == F.col("__b_iv")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"__k_{k}"))
    cond = cond & (F.col(start) <= F.col(point)) & (F.col(point) <= F.col(end))
    joined = located.join(spans, cond, how)
    return joined.drop("__b", "__b_iv", *[f"__k_{k}" for k in keys])


def overlapping_pairs(
    intervals: DataFrame,
    *,
    id_col: str,
    start: str,
    end: str,
    keys: Sequence[str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Pairs of intervals [start, end) with equal ``keys`` that share time, each pair once.

    The later-starting interval of a pair (ties by id) is placed in its start bucket only; the
    earlier one is listed under every bucket it spans. Columns: keys, id_a < id_b, overlap_s.
    """
    keys = list(keys)
    # both sides of the self-join come from one materialized copy of the intervals
    base = cut_lineage(intervals.where(F.col(end) > F.col(start)).select(*keys, id_col, start, end))
    a = base.select(
        *keys,
        F.col(id_col).alias("a_id"),
        F.col(start).alias("a_start"),
        F.col(end).alias("a_end"),
        _buckets_spanned(F.col(start), F.col(end), bucket_seconds).alias("__b"),
    )
    b = base.select(
        *keys,
        F.col(id_col).alias("b_id"),
        F.col(start).alias("b_start"),
        F.col(end).alias("b_end"),
        _bucket(F.col(start), bucket_seconds).alias("__b"),
    )
    earlier = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id"))
    )
    pairs = a.join(b, keys + ["__b"]).where(earlier & (F.col("b_start") < F.col("a_end")))
    overlap_end = F.least(F.col("a_end"), F.col("b_end"))
    return pairs.select(
        *keys,
        F.least("a_id", "b_id").alias(f"{id_col}_a"),
        F.greatest("a_id", "b_id").alias(f"{id_col}_b"),
        seconds_between(F.col("b_start"), overlap_end).alias("overlap_s"),
    )


def hourly_concurrency(intervals: DataFrame, *, start: str, end: str) -> DataFrame:
    """Per hour [h, h+1): the peak number of intervals [start, end) active at one instant, and how
    many are active at some instant of it.

    Each interval is listed under the hours it overlaps. Within an hour the active count is the
    number carried in from before the hour plus a running sum of starts (+1) and ends (-1) in
    time order, evaluated after all changes at one instant. Windows are per hour only.
    """
    hour = 3600
    live = intervals.where(F.col(end) > F.col(start)).select(start, end)
    end_excl = F.col(end) - F.expr("INTERVAL 1 MICROSECOND")
    spanned = live.select(
        start,
        end,
        F.explode(F.sequence(_bucket(F.col(start), hour), _bucket(end_excl, hour))).alias("h"),
    ).withColumn("h_start_us", F.col("h") * F.lit(hour * 1_000_000))
    spanned = cut_lineage(spanned)  # feeds both the per-hour counts and the event sweep
    s_us, e_us = ntz_micros(F.col(start)), ntz_micros(F.col(end))
    per_hour_runs = spanned.groupBy("h").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(s_us < F.col("h_start_us"), 1)).alias("carried"),
    )
    next_h_us = F.col("h_start_us") + F.lit(hour * 1_000_000)
    events = spanned.select(
        "h",
        F.explode(
            F.array(
                F.when(s_us >= F.col("h_start_us"), F.struct(s_us.alias("t"), F.lit(1).alias("d"))),
                F.when(e_us < next_h_us, F.struct(e_us.alias("t"), F.lit(-1).alias("d"))),
            )
        ).alias("ev"),
    ).where(F.col("ev").isNotNull())
    per_instant = events.groupBy("h", "ev.t").agg(F.sum("ev.d").alias("delta"))
    running = Window.partitionBy("h").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = per_instant.select("h", F.sum("delta").over(running).alias("level")).groupBy("h").agg(
        F.max("level").alias("best_change")
    )
    return per_hour_runs.join(best, "h", "left").select(
        ntz_from_micros(F.col("h") * F.lit(hour * 1_000_000)).alias("hour_start"),
        (F.col("carried") + F.greatest(F.lit(0), F.coalesce(F.col("best_change"), F.lit(0)))).cast("int").alias("peak"),
        "runs",
    )
