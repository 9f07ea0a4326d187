"""File loads of landed run events and step logs, one-off and incremental.

The incremental load is Structured Streaming with an ``availableNow`` trigger: the file source
records in its checkpoint which files each run took, and the file sink commits a run's output
atomically, so reruns and restarts never load a file twice and a stopped run leaves nothing
half-loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from warehouse_etl.operators.tables import write_table
from warehouse_etl.sources.ingest import CORRUPT, ingest_json, ingest_text_files, typed_json
from warehouse_etl.streaming.landing import ANY_AGE, folder_table, land_stream

RUN_EVENTS_SCHEMA = (
    "event_id bigint, run_id bigint, job string, event string, ts string, host string, msg string, "
    "tags array<string>, retry boolean, dt string"
)
RUN_EVENTS_COLUMNS = [
    "event_id", "run_id", "job", "event", "ts", "host", "msg", "tags", "retry", CORRUPT, "dt",
]


def load_run_events(spark: SparkSession, path: str, table: str = "ods.run_events") -> DataFrame:
    """Load landed run-event JSON Lines under the declared schema into a dt-partitioned table."""
    ingest_json(spark, path, table, schema=RUN_EVENTS_SCHEMA, strict=True, partition_by="dt", rebalance=True)
    return spark.table(table)


def load_step_logs(spark: SparkSession, path: str, table: str = "ods.step_log") -> tuple[DataFrame, DataFrame]:
    """Load every 13-field step log file under ``path``; returns the table and the failed files.

    Failed files and their reasons are also appended to ``<table>_failed_files``.
    """
    failed = write_table(ingest_text_files(spark, path, table, width=13), f"{table}_failed_files")
    return spark.table(table), spark.table(failed)


def incremental_run_events(spark: SparkSession, landing: str, output: str, checkpoint: str) -> None:
    """Load the run-event files that arrived since the last run into the dt-partitioned folder."""
    lines = spark.readStream.options(**ANY_AGE).option("lineSep", "\n").text(landing)
    typed = typed_json(lines, StructType.fromDDL(RUN_EVENTS_SCHEMA)).select(*RUN_EVENTS_COLUMNS)
    query = land_stream(typed, output, checkpoint, available_now=True, partition_by=["dt"])
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_events_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    """The rows loaded into ``output`` so far, as catalog ``table`` partitioned by ``dt``."""
    schema = RUN_EVENTS_SCHEMA.replace("dt string", f"{CORRUPT} string, dt string")
    return folder_table(spark, table, output, schema, "dt").select(*RUN_EVENTS_COLUMNS)
