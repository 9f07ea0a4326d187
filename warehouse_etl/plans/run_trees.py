"""Totals of runs together with all runs launched beneath them, by a recursive SQL job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warehouse_etl.operators.jobs import run_job
from warehouse_etl.operators.runs import run_summary
from warehouse_etl.session import cut_lineage, target_table
from warehouse_etl.sources.tables import read_table

# Every run walks up to the runs above it, one step a round. It stops at a run without a known
# parent, and in a loop of parents once it is back at a run it has passed.
TREE_JOB = """
CREATE OR REPLACE TEMPORARY VIEW run_links AS
SELECT c.run_id, c.parent_run_id FROM $runs$ c LEFT SEMI JOIN $runs$ p ON p.run_id = c.parent_run_id;

CREATE TABLE $table$ USING parquet AS
WITH RECURSIVE above (run_id, top, passed) AS (
  SELECT run_id, run_id, array(run_id) FROM $runs$
  UNION ALL
  SELECT a.run_id, l.parent_run_id, array_append(a.passed, l.parent_run_id)
  FROM above a JOIN run_links l ON l.run_id = a.top
  WHERE NOT array_contains(a.passed, l.parent_run_id)
)
SELECT a.top AS run_id, count(*) AS tree_runs, count_if(r.outcome = 'error') AS failed_runs, count_if(r.outcome = 'open') AS open_runs,
  sum(r.lines_written) AS lines_written, max(r.end_ts) AS last_end_ts
FROM above a JOIN $runs$ r ON r.run_id = a.run_id
GROUP BY a.top
"""
#: Spark stops recursive queries after 100 rounds or a million rows unless told otherwise.
LIMITS = ("spark.sql.cteRecursionLevelLimit", "spark.sql.cteRecursionRowLimit")


def tree_totals(runs: DataFrame, table: str) -> DataFrame:
    """Write the totals of every run's tree to the new ``table`` and return it.

    ``runs`` has one row per run: ``run_id, parent_run_id, outcome, lines_written, end_ts``.
    """
    spark = runs.sparkSession
    cut_lineage(runs).createOrReplaceTempView("tree_runs_input")
    before = {name: spark.conf.get(name) for name in LIMITS}
    try:
        for name in LIMITS:
            spark.conf.set(name, "-1")
        run_job(spark, TREE_JOB, {"runs": "tree_runs_input", "table": table})
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.table(table)


def run_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written and failures of each run together with all runs launched beneath it."""
    runs = run_summary(read_table(spark, data_dir, "run_log"))
    runs = runs.select("run_id", "parent_run_id", "outcome", "lines_written", "end_ts")
    return tree_totals(runs, target_table(spark, None, "dws.run_tree_totals"))
