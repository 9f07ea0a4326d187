"""Reading landed tables and storing intermediate results in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it from there.

    Later steps then start from files that every executor can read, so losing an executor repeats
    neither the Python work nor the shuffles behind ``df``. Text columns are compressed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_unique_key(docs: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells its rows apart.

    That is the id itself unless it repeats or is null somewhere; then the rows are numbered and
    stored, so that every later step sees the same numbers.
    """
    if docs.groupBy(id_column).count().where(F.col(id_column).isNull() | (F.col("count") > 1)).isEmpty():
        return docs, id_column
    key = "row_number"
    while key in docs.columns:
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-rows"), key
