"""SQL jobs that call the shipped Python functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.functions import shipped, shipped_tables
from warehouse_etl.functions.registry import register_functions, register_table_functions
from warehouse_etl.operators.jobs import run_job
from warehouse_etl.operators.runs import normalized_status
from warehouse_etl.sources.tables import read_table

UDF_JOB = """
SELECT log_id,
       add_typed(lines_written, lines_rejected) AS rows_sum,
       add(lines_written, lines_rejected) AS rows_sum_text,
       add(job_name, host) AS tag
FROM $source$
"""


def udf_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped ``add`` over run-log columns, as text (no declared type) and typed."""
    register_functions(spark, shipped, ["add"])
    spark.udf.register("add_typed", shipped.add, "bigint")
    read_table(spark, data_dir, "run_log").createOrReplaceTempView("udf_run_log")
    return run_job(spark, UDF_JOB, {"source": "udf_run_log"}).results[-1]


REGISTERED_JOB = """
SELECT '$name$' AS function, count(*) AS calls, count($name$(job_name, host)) AS non_null_results
FROM $source$
"""


def register_udfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every function of the shipped module and call each once per run-log row."""
    names = register_functions(spark, shipped)
    read_table(spark, data_dir, "run_log").createOrReplaceTempView("udf_run_log")
    frames = [run_job(spark, REGISTERED_JOB, {"name": n, "source": "udf_run_log"}).results[-1] for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


FRAMES_JOB = """
SELECT e.log_id, e.run_id, f.*
FROM $source$ e, LATERAL stack_frames(e.log_text) f
"""


def error_stack_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stack frames in the texts of error log rows, to find the code that fails."""
    register_table_functions(spark, shipped_tables, ["stack_frames"])
    errors = read_table(spark, data_dir, "run_log").where((normalized_status() == "error") & F.col("log_text").isNotNull())
    once = errors.groupBy("log_id").agg(F.any_value(F.struct("run_id", "log_text")).alias("row")).select("log_id", "row.*")
    once.createOrReplaceTempView("error_texts")
    return run_job(spark, FRAMES_JOB, {"source": "error_texts"}).results[-1]
