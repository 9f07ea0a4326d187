"""Readers for the warehouse's landed Parquet tables.

Every job takes a folder and reads ``<folder>/<name>.parquet`` lazily, so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
