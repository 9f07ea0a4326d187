"""Catalog table jobs: write modes, formats, partitioned loads and reloads, multi-insert, CTAS.

Each job writes managed tables through :func:`warehouse_etl.operators.tables.write_table` or SQL
and returns the resulting table read back, so what is checked is what the catalog holds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.operators.jobs import run_job
from warehouse_etl.operators.runs import run_summary
from warehouse_etl.operators.tables import list_partitions, overwrite_partitions, write_table
from warehouse_etl.session import bounded_broadcast, target_database, target_table
from warehouse_etl.sources.ingest import loader_for, path_kind
from warehouse_etl.sources.tables import read_table

JOB_COLUMNS = [
    "job_id", "job_name", "kind", "layer", "owner", "source_type", "source_path", "target_table",
    "partition_by", "write_mode", "file_format", "sla_minutes", "upstream_ids", "enabled", "updated_at",
]


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "etl_jobs").select(*JOB_COLUMNS)


def append_load_twice(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Create a table by an append, append the same rows again (columns reversed), keep both."""
    table = target_table(spark, table, "cfg.jobs")
    jobs = _jobs(spark, data_dir)
    write_table(jobs, table, mode="append")
    write_table(jobs.select(*reversed(jobs.columns)), table, mode="append")
    return spark.table(table)


def overwrite_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replace a whole table: all rows first, then only the enabled ones by an overwrite."""
    table = target_table(spark, table, "cfg.jobs")
    jobs = _jobs(spark, data_dir)
    write_table(jobs, table, mode="append")
    write_table(jobs.where(F.col("enabled")), table, mode="overwrite")
    return spark.table(table).select("job_id", "job_name", "enabled", "target_table", "upstream_ids", "updated_at")


def write_if_absent(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write only when the table is absent: then ignore mode skips and error mode raises; both write nothing."""
    table = target_table(spark, table, "cfg.jobs")
    jobs = _jobs(spark, data_dir).select("job_id", "job_name", "layer")
    write_table(jobs.where(F.col("layer") == "ods"), table, mode="ignore")
    write_table(jobs, table, mode="ignore")
    try:
        write_table(jobs, table, mode="error")
    except Exception as exc:
        if "already exists" not in str(exc).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError("error mode wrote to an existing table")
    return spark.table(table)


def write_format_roundtrip(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """Store the job configuration as parquet, orc and json tables and read each one back.

    A csv table cannot hold the array column; that write fails and leaves no table behind.
    """
    db = target_database(spark, db, "cfg")
    jobs = _jobs(spark, data_dir)
    parts = []
    for fmt in ("parquet", "orc", "json"):
        table = write_table(jobs, f"{db}.jobs_{fmt}", mode="overwrite", format=fmt)
        parts.append(spark.table(table).select(F.lit(fmt).alias("format"), *JOB_COLUMNS))
    csv_table = f"{db}.jobs_csv"
    try:
        write_table(jobs, csv_table, mode="error", format="csv")
    except AnalysisException as exc:
        if exc.getCondition() != "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE":
            raise
    if spark.catalog.tableExists(csv_table):
        raise RuntimeError("csv write of array columns left a table")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def _run_log_table(spark: SparkSession, data_dir: str, table: str) -> str:
    log = _log(spark, data_dir)
    cols = [c for c in log.columns if c != "run_date"] + ["run_date"]
    write_table(log.select(*cols), table, mode="append", partition_by="run_date", rebalance=True)
    return table


def partitioned_write(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the run log into a table partitioned by run date (one folder per day)."""
    return spark.table(_run_log_table(spark, data_dir, target_table(spark, table, "ods.run_log")))


def show_partitions_catalog(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Partitions of a day-partitioned run-log table, as the catalog lists them."""
    table = _run_log_table(spark, data_dir, target_table(spark, table, "ods.run_log_parts"))
    return list_partitions(spark, table)


RELOAD_DAYS = ("2026-03-10", "2026-03-11", "2026-03-12")


def reload_run_partitions(
    spark: SparkSession, data_dir: str, table: str | None = None, days: tuple[str, ...] = RELOAD_DAYS
) -> DataFrame:
    """Reload a few run-date partitions with de-duplicated rows; every other day stays as it was."""
    table = _run_log_table(spark, data_dir, target_table(spark, table, "ods.run_log"))
    cleaned = _log(spark, data_dir).where(F.col("run_date").isin(*days)).dropDuplicates(["log_id"])
    overwrite_partitions(spark, cleaned, table)
    return spark.table(table).select("log_id", "run_id", "status", "log_ts", "run_date")


MULTI_INSERT = """
FROM $source$
INSERT INTO $db$.run_start
  SELECT log_id, run_id, lower(regexp_replace(status, '^\\\\s+|\\\\s+$', '')) AS status, log_ts
  WHERE lower(regexp_replace(status, '^\\\\s+|\\\\s+$', '')) = 'start'
INSERT INTO $db$.run_final
  SELECT log_id, run_id, lower(regexp_replace(status, '^\\\\s+|\\\\s+$', '')) AS status, log_ts
  WHERE lower(regexp_replace(status, '^\\\\s+|\\\\s+$', '')) IN ('end', 'error', 'stop')
"""


def insert_multi_target(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """One multi-insert statement splits run-log rows into start rows and final rows."""
    db = target_database(spark, db, "ods")
    for t in ("run_start", "run_final"):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{t} (log_id BIGINT, run_id BIGINT, status STRING, log_ts TIMESTAMP_NTZ) USING parquet")
    _log(spark, data_dir).createOrReplaceTempView("multi_insert_run_log")
    run_job(spark, [MULTI_INSERT.strip()], {"db": db, "source": "multi_insert_run_log"})
    start = spark.table(f"{db}.run_start").select(F.lit("run_start").alias("target"), "*")
    final = spark.table(f"{db}.run_final").select(F.lit("run_final").alias("target"), "*")
    return start.unionByName(final)


CTAS_SETUP = """
CREATE DATABASE IF NOT EXISTS $db$;
CREATE OR REPLACE VIEW $db$.v_enabled_jobs AS
  SELECT job_id, job_name, layer FROM parquet.`$jobs_path$` WHERE enabled;
CREATE TABLE $db$.job_run_counts USING parquet AS
  SELECT j.job_id, j.job_name, count(DISTINCT l.run_id) AS runs, count(*) AS log_rows
  FROM parquet.`$log_path$` l JOIN $db$.v_enabled_jobs j ON l.job_id = j.job_id
  GROUP BY j.job_id, j.job_name;
SELECT job_id, job_name, runs, log_rows FROM $db$.job_run_counts
"""


def create_tables_ctas(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """Setup steps of a job: a database, a view over the enabled jobs and a table from a query."""
    db = target_database(spark, db, "stage")
    base = data_dir.rstrip("/")
    variables = {"db": db, "jobs_path": f"{base}/etl_jobs.parquet", "log_path": f"{base}/run_log.parquet"}
    return run_job(spark, CTAS_SETUP, variables).results[-1]


def load_file_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader each configured job's source type selects, and how its path is written."""
    jobs = read_table(spark, data_dir, "etl_jobs")
    loader = loader_for(F.col("source_type"))
    return jobs.select(
        "job_id",
        "source_type",
        loader.alias("loader"),
        loader.isNotNull().alias("accepted"),
        path_kind(F.col("source_path")).alias("path_kind"),
    )


def validate_target_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each load target names a table as database.table (exactly one dot)."""
    jobs = read_table(spark, data_dir, "etl_jobs")
    parts = F.split(F.col("target_table"), r"\.", -1)
    valid = F.coalesce(F.size(parts) == 2, F.lit(False))
    return jobs.select(
        "job_id",
        "target_table",
        valid.alias("valid"),
        F.when(valid, parts[0]).alias("db"),
        F.when(valid, parts[1]).alias("tbl"),
    )


def run_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with configured job attributes, outcome, duration and row counts."""
    runs = run_summary(_log(spark, data_dir), with_log_rows=True)
    jobs = bounded_broadcast(read_table(spark, data_dir, "etl_jobs").select("job_id", "layer", "owner"))
    return runs.join(jobs, "job_id", "left").select(
        "run_id", "job_id", "layer", "owner", "parent_run_id", "outcome", "start_ts", "end_ts",
        "duration_s", "lines_read", "lines_written", "lines_rejected", "host", "log_rows", "run_date",
    )


def dwd_run_fact(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build the run fact table partitioned by run date; a rerun replaces only the days it covers."""
    facts = run_fact(spark, data_dir)
    table = target_table(spark, table, "dwd.run_fact")
    if not spark.catalog.tableExists(table):
        write_table(facts.limit(0), table, mode="error", partition_by="run_date")
    overwrite_partitions(spark, facts.hint("rebalance", "run_date"), table)
    return spark.table(table)
