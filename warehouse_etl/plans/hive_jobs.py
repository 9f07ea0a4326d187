"""SQL jobs that need a Hive-enabled session: Hive SerDe tables, LOAD DATA and Hive function classes.

These run only on a session built with ``enableHiveSupport()`` and a metastore the cluster
provides; on any other session they stop with a clear error before touching data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.operators.jobs import run_job
from warehouse_etl.session import scratch_path, target_database
from warehouse_etl.sources.tables import read_table


def require_hive(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "hive":
        raise RuntimeError("this job needs a session with Hive support (enableHiveSupport())")


HIVE_TABLE_JOB = """
SET hive.exec.dynamic.partition.mode=nonstrict;
CREATE TABLE $db$.run_log_text (log_id BIGINT, run_id BIGINT, status STRING, run_date STRING)
  ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' STORED AS TEXTFILE;
LOAD DATA INPATH '$staged$' INTO TABLE $db$.run_log_text;
CREATE TABLE $db$.run_log_orc (log_id BIGINT, run_id BIGINT, status STRING)
  PARTITIONED BY (run_date STRING) STORED AS ORC;
INSERT OVERWRITE TABLE $db$.run_log_orc PARTITION (run_date)
  SELECT log_id, run_id, status, run_date FROM $db$.run_log_text;
SELECT run_date, count(*) AS log_rows, count(DISTINCT run_id) AS runs FROM $db$.run_log_orc GROUP BY run_date
"""


def job_hive_tables(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """Stage the run log as tab-separated text, LOAD DATA it into a Hive text table, then copy it
    into a partitioned ORC table with a dynamic-partition insert, and count rows per day."""
    require_hive(spark)
    staged = scratch_path(spark, "hive-staged")
    read_table(spark, data_dir, "run_log").select(
        F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in ("log_id", "run_id", "status", "run_date")])
    ).write.text(staged)
    db = target_database(spark, db, "hive_ods")
    return run_job(spark, HIVE_TABLE_JOB, {"db": db, "staged": staged}).results[-1]


HIVE_FUNCTION_JOB = """
CREATE TEMPORARY FUNCTION hive_upper AS 'org.apache.hadoop.hive.ql.udf.generic.GenericUDFUpper';
CREATE TEMPORARY FUNCTION hive_max AS 'org.apache.hadoop.hive.ql.udf.generic.GenericUDAFMax';
CREATE TEMPORARY FUNCTION hive_explode AS 'org.apache.hadoop.hive.ql.udf.generic.GenericUDTFExplode';
SELECT hive_upper(trim(status)) AS status, hive_max(log_ts) AS last_log, count(*) AS log_rows
FROM $source$ GROUP BY hive_upper(trim(status));
SELECT run_id, part FROM $source$ LATERAL VIEW hive_explode(split(job_name, '_')) t AS part
"""


def hive_function_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Hive UDF, UDAF and UDTF classes to the run log inside a SQL job."""
    require_hive(spark)
    read_table(spark, data_dir, "run_log").createOrReplaceTempView("hive_fn_run_log")
    return run_job(spark, HIVE_FUNCTION_JOB, {"source": "hive_fn_run_log"}).results[0]
