"""Daily purchase count and revenue by customer market segment, as a parameterized SQL job.

The job reads an events table loaded from day-partitioned JSON Lines, keeps purchases in a day
range (the ``dt`` filter prunes partitions at the scan), joins customers, stores the daily
segment totals as a table and returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warehouse_etl.operators.jobs import run_job
from warehouse_etl.session import target_database
from warehouse_etl.sources.ingest import ingest_json

EVENTS_SCHEMA = "event_id bigint, ts string, user_id bigint, event_type string, value double, props string, dt string"

SEGMENT_REVENUE_JOB = """
-- purchases of the requested days; dt is the partition column, so only those days are read
CREATE OR REPLACE TEMPORARY VIEW segment_purchases AS
SELECT dt, user_id, value FROM $db$.events
WHERE event_type = 'purchase' AND dt BETWEEN '$first_day$' AND '$last_day$';

CREATE TABLE IF NOT EXISTS $db$.daily_segment_revenue (dt STRING, c_mktsegment STRING, purchases BIGINT, revenue DOUBLE)
USING parquet;

INSERT OVERWRITE $db$.daily_segment_revenue
SELECT p.dt, c.c_mktsegment, count(*) AS purchases, sum(p.value) AS revenue
FROM segment_purchases p JOIN $customers$ c ON p.user_id = c.c_custkey
GROUP BY p.dt, c.c_mktsegment;

SELECT dt, c_mktsegment, purchases, revenue FROM $db$.daily_segment_revenue;
"""


def load_events(spark: SparkSession, json_path: str, db: str) -> str:
    """Load day-partitioned event JSON Lines into ``<db>.events`` (partitioned by ``dt``), replacing what it held."""
    return ingest_json(spark, json_path, f"{db}.events", schema=EVENTS_SCHEMA, mode="overwrite", partition_by="dt", rebalance=True)


def segment_revenue(
    spark: SparkSession,
    events_json: str,
    customers: DataFrame,
    *,
    db: str | None = None,
    first_day: str = "2024-01-01",
    last_day: str = "2024-01-07",
) -> DataFrame:
    """Load the events, run the job for the day range and return the stored result table."""
    db = target_database(spark, db, "mart")
    load_events(spark, events_json, db)
    customers.createOrReplaceTempView("segment_customers")
    variables = {"db": db, "first_day": first_day, "last_day": last_day, "customers": "segment_customers"}
    result = run_job(spark, SEGMENT_REVENUE_JOB, variables)
    return result.results[-1]
