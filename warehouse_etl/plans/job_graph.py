"""The job dependency graph and the run tree: levels, downstream impact, cycles, roots, critical path.

Edges come from each configured job's ``upstream_ids``: an edge u -> v when u is listed by v and
both are configured jobs. Ids naming no job and repeated ids are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.operators.graph import dag_levels, mutual_groups, pointer_roots, transitive_closure
from warehouse_etl.operators.runs import run_summary, seconds_between
from warehouse_etl.session import cut_lineage
from warehouse_etl.sources.tables import read_table


def job_edges(jobs: DataFrame) -> DataFrame:
    ids = jobs.select(F.col("job_id").alias("src"))
    return (
        jobs.select(F.explode("upstream_ids").alias("src"), F.col("job_id").alias("dst"))
        .join(ids, "src", "left_semi")
        .distinct()
    )


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "etl_jobs")


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job reachable downstream of each job, with the shortest number of hops."""
    closure = transitive_closure(job_edges(_jobs(spark, data_dir)))
    return closure.select(
        F.col("src").alias("job_id"), F.col("dst").alias("downstream_id"), F.col("hops").cast("int")
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that depend on each other in a loop, grouped into strongly connected groups."""
    closure = transitive_closure(job_edges(_jobs(spark, data_dir)))
    return mutual_groups(closure).select(F.col("node").alias("job_id"), "group_id", "size")


def job_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's level in the dependency graph (NULL on or below a cycle) and cycle membership."""
    jobs = _jobs(spark, data_dir)
    edges = job_edges(jobs)
    levels = dag_levels(jobs.select(F.col("job_id").alias("node")), edges)
    # every cycle lies among the jobs left without a level, so reachability is only needed there
    open_nodes = levels.where(F.col("level").isNull()).select("node")
    inner = edges.join(open_nodes.withColumnRenamed("node", "src"), "src", "left_semi").join(
        open_nodes.withColumnRenamed("node", "dst"), "dst", "left_semi"
    )
    closure = transitive_closure(inner)
    on_cycle = closure.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"), F.lit(True).alias("on_cycle"))
    return (
        jobs.select(F.col("job_id").alias("node"))
        .join(levels, "node", "left")
        .join(on_cycle, "node", "left")
        .select(
            F.col("node").alias("job_id"),
            "level",
            F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"),
            "upstreams",
        )
    )


def run_tree_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-level run that launched each run, its depth, and whether the chain broke off."""
    runs = run_summary(read_table(spark, data_dir, "run_log")).select("run_id", "parent_run_id")
    roots = pointer_roots(runs, node="run_id", parent="parent_run_id")
    return roots.select(
        F.col("node").alias("run_id"), F.col("root").alias("root_run_id"), "depth", "dangling"
    )


def critical_path_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's critical path: walking back from the run that finished last that day.

    The last successful run of a day ends the path. Its predecessor is the upstream job's
    successful run that day which ended last before this run started, and so on until a run has
    no such upstream run. Rows: run_date, step (0 for the last run, counting back), run_id,
    job_id, start_ts, end_ts and wait_s (time between the predecessor's end and this start).
    """
    edges = cut_lineage(job_edges(_jobs(spark, data_dir)))
    ok = cut_lineage(
        run_summary(read_table(spark, data_dir, "run_log"))
        .where((F.col("outcome") == "end") & F.col("end_ts").isNotNull() & F.col("job_id").isNotNull())
        .select("run_id", "job_id", "run_date", "start_ts", "end_ts")
    )
    last = ok.groupBy("run_date").agg(
        F.max_by(F.struct("run_id", "job_id", "start_ts", "end_ts"), F.struct("end_ts", "run_id")).alias("r")
    ).select("run_date", F.lit(0).alias("step"), "r.*")
    path = cut_lineage(last)
    frontier = path
    step = 0
    # each step is read back from the stored path: a step stored on its own may keep filters on columns
    # of earlier steps, and Spark cannot plan a union of such tables
    while True:
        step += 1
        cand = (
            frontier.alias("f")
            .join(edges.alias("e"), F.col("e.dst") == F.col("f.job_id"))
            .join(
                ok.alias("o"),
                (F.col("o.job_id") == F.col("e.src"))
                & (F.col("o.run_date") == F.col("f.run_date"))
                & (F.col("o.end_ts") <= F.col("f.start_ts"))
                # strictly earlier by (end_ts, run_id): the walk always ends, even on cycles
                & (
                    (F.col("o.end_ts") < F.col("f.end_ts"))
                    | ((F.col("o.end_ts") == F.col("f.end_ts")) & (F.col("o.run_id") < F.col("f.run_id")))
                ),
            )
            .groupBy(F.col("f.run_date").alias("run_date"))
            .agg(
                F.max_by(
                    F.struct(F.col("o.run_id").alias("run_id"), F.col("o.job_id").alias("job_id"), F.col("o.start_ts").alias("start_ts"), F.col("o.end_ts").alias("end_ts")),
                    F.struct(F.col("o.end_ts"), F.col("o.run_id")),
                ).alias("r")
            )
            .select("run_date", F.lit(step).alias("step"), "r.*")
        )
        path = cut_lineage(path.unionByName(cand))
        frontier = path.where(F.col("step") == step)
        if frontier.isEmpty():
            break
    prev = path.select("run_date", (F.col("step") - 1).alias("step"), F.col("end_ts").alias("prev_end"))
    return path.join(prev, ["run_date", "step"], "left").select(
        "run_date",
        F.col("step").cast("int"),
        "run_id",
        "job_id",
        "start_ts",
        "end_ts",
        seconds_between(F.col("prev_end"), F.col("start_ts")).alias("wait_s"),
    )
