"""Ordered computations per key that stay parallel when one key holds a large share of rows.

A window partitioned by a key alone sends all of that key's rows to one task. Here rows are also
sliced by time: work inside a slice is a window over (key, slice), and only per-slice totals (one
row per key and slice) travel through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_etl.operators.runs import ntz_micros
from warehouse_etl.session import cut_lineage

DAY_US = 24 * 3600 * 1_000_000


def time_slice(ts: Column, width_us: int) -> Column:
    return F.floor(ntz_micros(ts) / F.lit(width_us)).cast("bigint")


def prefix_count_before(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    flag: Column,
    out: str,
    slice_us: int = DAY_US,
) -> DataFrame:
    """Add ``out``: rows of the same key strictly before this one (by ``order``) where ``flag``.

    ``order`` must start with ``ts`` so time slices follow the order.
    """
    keys = list(keys)
    # the input feeds the per-slice window and the slice totals: materialize it once
    sliced = cut_lineage(
        df.withColumn("__slice", time_slice(F.col(ts), slice_us)).withColumn("__flag", flag.cast("int"))
    )
    within = Window.partitionBy(*keys, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sliced = sliced.withColumn("__in_slice", F.coalesce(F.sum("__flag").over(within), F.lit(0)))
    totals = sliced.groupBy(*keys, "__slice").agg(F.sum("__flag").alias("__total"))
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("__before", F.coalesce(F.sum("__total").over(earlier), F.lit(0))).drop("__total")
    return (
        sliced.join(carried, keys + ["__slice"], "left")
        .withColumn(out, (F.col("__in_slice") + F.col("__before")).cast("long"))
        .drop("__slice", "__flag", "__in_slice", "__before")
    )


def trailing_time_window(
    df: DataFrame,
    *,
    keys: Sequence[str],
    ts: str,
    span_us: int,
    aggregates: dict[str, Column],
    shorter_spans: dict[str, int] | None = None,
) -> DataFrame:
    """Add sums and counts over rows of the same key with time in [ts - span, ts] (both ends included).

    ``shorter_spans`` names aggregates that look back less far than ``span_us``.

    Time is cut into slices as long as the span, so a row's frame is the end of the slice before and
    the start of its own. Both are running totals, and the work grows with the rows, however many of
    them a frame holds; a moving frame would add all of its rows up again for each row.
    """
    spans = dict.fromkeys(aggregates, span_us) | (shorter_spans or {})
    for span in dict.fromkeys(spans.values()):
        df = _add_trailing(df, list(keys), ts, span, {name: agg for name, agg in aggregates.items() if spans[name] == span})
    return df


def _add_trailing(df: DataFrame, keys: list[str], ts: str, span_us: int, aggregates: dict[str, Column]) -> DataFrame:
    columns, names = df.columns, list(aggregates)
    sliced = df.withColumn("__t", ntz_micros(F.col(ts))).withColumn("__slice", F.floor(F.col("__t") / F.lit(span_us)).cast("bigint"))
    in_slice = Window.partitionBy(*keys, "__slice")
    forward, backward = (in_slice.orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.asc("__t"), F.desc("__t")))
    totals = sliced.select(
        "*",
        F.struct(*[agg.over(forward).alias(name) for name, agg in aggregates.items()]).alias("__until"),
        F.struct(*[agg.over(backward).alias(name) for name, agg in aggregates.items()]).alias("__from"),
    )
    # each row leaves its total in its slice and looks up, one span earlier, the total left there
    row = F.struct(*columns, "__until")
    left = F.struct(F.col("__t").alias("__at"), F.col("__slice").alias("__in"), F.col("__from").alias("__total"), F.when(F.lit(False), row).alias("__row"))
    looks = F.struct((F.col("__t") - span_us).alias("__at"), (F.col("__slice") - 1).alias("__in"), F.when(F.lit(False), F.col("__from")).alias("__total"), row.alias("__row"))
    both = totals.select(*keys, F.inline(F.array(left, looks)))
    later = Window.partitionBy(*keys, "__in").orderBy(F.desc("__at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.select("__row", F.last("__total", ignorenulls=True).over(later).alias("__total")).where(F.col("__row").isNotNull())
    own, before = (lambda n: F.col(f"__row.__until.{n}")), (lambda n: F.col(f"__total.{n}"))
    kinds = {f.name: f.dataType for f in totals.schema["__until"].dataType.fields}
    return found.select(
        *[F.col(f"__row.`{c}`") for c in columns],
        *[F.coalesce(own(n) + before(n), own(n), before(n)).cast(kinds[n]).alias(n) for n in names],
    )
