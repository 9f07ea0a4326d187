"""Reports on what users do: the click that led to a purchase, and active users over trailing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.operators.asof import with_latest_before
from warehouse_etl.operators.daily_sketches import summarize_days, trailing_distinct
from warehouse_etl.session import target_table
from warehouse_etl.sources.tables import read_table

WINDOW_DAYS = (1, 7, 28)


def purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the user's last click before it, however long ago.

    Of clicks at the same moment the one with the largest id counts.
    """
    events = read_table(spark, data_dir, "events").select("event_id", "user_id", "ts", "value", "event_type")
    purchases = events.where(F.col("event_type") == "purchase").drop("event_type")
    clicks = events.where(F.col("event_type") == "click").drop("event_type", "value")
    return with_latest_before(
        purchases, clicks, key="user_id", ts="ts", tie_break="event_id", columns={"click_id": "event_id", "click_ts": "ts"}
    )


def active_users_trailing(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Estimated active users of the 1, 7 and 28 days that end with each day.

    Every day's users are summarized once into ``table``; the estimates come from there alone.
    """
    events = read_table(spark, data_dir, "events").select(F.to_date("ts").alias("day"), "user_id")
    table = summarize_days(events, target_table(spark, table, "dws.user_day_summary"), day="day", value="user_id")
    return trailing_distinct(spark.table(table), WINDOW_DAYS).withColumnRenamed("estimate", "active_users")
