"""As-of joins: each fact gets the latest earlier event of its key.

Facts and events are sliced by time. Inside a slice one ordered window finds the latest event; what
a slice ends with is carried forward to the next ones through a window over one row per key and
slice. A key that holds a large share of all rows is thus spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_etl.operators.ordered import time_slice

HOUR_US = 3600 * 1_000_000


def with_latest_before(
    facts: DataFrame,
    events: DataFrame,
    *,
    key: str,
    ts: str,
    tie_break: str,
    columns: Mapping[str, str],
    slice_us: int = HOUR_US,
) -> DataFrame:
    """Every row of ``facts`` with columns of the latest row of ``events`` strictly before it.

    Both sides have the columns ``key`` and ``ts``. Among events of the same time the one with the
    largest ``tie_break`` counts (nulls are smallest). ``columns`` maps the names of new columns to
    columns of ``events``; they are null where no event is earlier, and where the fact's key or time
    is null. Repeated facts stay, repeated events change nothing.
    """
    event = F.struct(F.col(ts).alias("ts"), F.col(tie_break).alias("tie"), F.struct(*[F.col(c).alias(n) for n, c in columns.items()]).alias("found"))
    known = F.col(key).isNotNull() & F.col(ts).isNotNull()
    place = [F.col(key).alias("key"), time_slice(F.col(ts), slice_us).alias("slice"), F.col(ts).alias("at")]
    events = events.where(known).select(*place, event.alias("event"))
    placed = facts.where(known).select(*place, F.struct("*").alias("fact"))

    # events at a fact's own time come after it
    order = [F.col("at"), F.col("event").isNotNull(), F.col("event")]
    so_far = Window.partitionBy("key", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = placed.unionByName(events, allowMissingColumns=True)
    inside = rows.withColumn("event", F.last("event", ignorenulls=True).over(so_far)).where(F.col("fact").isNotNull())

    slices = placed.select("key", "slice").unionByName(events.select("key", "slice", "event"), allowMissingColumns=True)
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.groupBy("key", "slice").agg(F.max("event").alias("event"))
    carried = carried.select("key", "slice", F.last("event", ignorenulls=True).over(earlier).alias("carried"))

    latest = F.coalesce("event", "carried")
    joined = inside.join(carried, ["key", "slice"], "left").select("fact.*", *[latest["found"][n].alias(n) for n in columns])
    types = {f.name: f.dataType for f in joined.schema}
    nothing: list[Column] = [F.lit(None).cast(types[n]).alias(n) for n in columns]
    return joined.unionByName(facts.where(~known).select("*", *nothing))
