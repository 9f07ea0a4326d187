"""Reports over the ETL run log: durations, daily summaries, SLAs, streaks, rollups and more.

Each function takes a session and the folder holding the landed tables and returns a lazy
DataFrame. All of them start from :func:`warehouse_etl.operators.runs.run_summary`, one grouped
aggregation per run, and then aggregate, join or window the much smaller run table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warehouse_etl.operators.runs import (
    FINAL_STATUSES,
    finished_runs,
    mean_seconds,
    normalized_status,
    run_summary,
    strip_ws,
)
from warehouse_etl.operators.intervals import hourly_concurrency, overlapping_pairs
from warehouse_etl.operators.ordered import prefix_count_before, trailing_time_window
from warehouse_etl.session import bounded_broadcast, cut_lineage
from warehouse_etl.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "etl_jobs")


def clean_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log without copies and status-less rows; status and names normalized, late rows flagged."""
    log = _log(spark, data_dir).where(F.col("status").isNotNull()).dropDuplicates(["log_id"])
    status = normalized_status("status")
    is_final = status.isin(*FINAL_STATUSES)
    late = (
        is_final
        & F.col("end_ts").isNotNull()
        & (F.col("log_ts") > F.col("end_ts") + F.expr("INTERVAL 1 HOUR"))
    )
    return log.select(
        "log_id",
        "run_id",
        "job_id",
        strip_ws("job_name").alias("job_name"),
        status.alias("status"),
        is_final.alias("is_final"),
        "log_ts",
        F.to_date("log_ts").alias("log_day"),
        F.coalesce(late, F.lit(False)).alias("late"),
        "lines_read",
        "lines_written",
        "lines_rejected",
    )


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and duration of every run that has a final row."""
    return finished_runs(_log(spark, data_dir)).select(
        "run_id", "job_id", "outcome", "start_ts", "end_ts", "duration_s"
    )


def daily_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and run date: runs, outcomes, open runs, mean duration and rows written."""
    runs = run_summary(_log(spark, data_dir))
    out = F.col("outcome")
    return runs.groupBy("job_id", "run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(out == "end", 1)).alias("succeeded"),
        F.count(F.when(out == "error", 1)).alias("failed"),
        F.count(F.when(out == "stop", 1)).alias("stopped"),
        F.count(F.when(out == "open", 1)).alias("open"),
        mean_seconds("duration_us").alias("avg_duration_s"),
        F.coalesce(F.sum("lines_written"), F.lit(0)).cast("bigint").alias("rows_written"),
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal sequences of consecutive failed runs per job.

    Failed runs preceded by the same number of non-failed runs of their job form one streak. That
    count is a prefix count computed per day slice, so a busy job is not ordered in one task.
    """
    runs = finished_runs(_log(spark, data_dir)).where(F.col("job_id").isNotNull()).select(
        "job_id", "run_id", "start_ts", (F.col("outcome") == "error").alias("is_error")
    )
    counted = prefix_count_before(
        runs, keys=["job_id"], order=["start_ts", "run_id"], ts="start_ts", flag=~F.col("is_error"), out="island"
    )
    order = F.struct("start_ts", "run_id")
    return (
        counted.where("is_error")
        .groupBy("job_id", "island")
        .agg(
            F.min_by("run_id", order).alias("first_run"),
            F.max_by("run_id", order).alias("last_run"),
            F.count(F.lit(1)).cast("int").alias("failures"),
            F.min("start_ts").alias("started"),
        )
        .drop("island")
    )


def run_duration_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's duration against its job's trailing seven-day mean, ranked within job and day.

    The seven-day frame is evaluated per job and week slice (each week also sees the week before),
    so a busy job's history is never one window partition.
    """
    runs = run_summary(_log(spark, data_dir)).where(F.col("duration_s").isNotNull())
    week = 7 * 24 * 3600 * 1_000_000
    with_avg = trailing_time_window(
        runs.select("run_id", "job_id", "run_date", "duration_s", "duration_us", "start_ts"),
        keys=["job_id"],
        ts="start_ts",
        span_us=week,
        aggregates={"sum_us": F.sum("duration_us"), "n": F.count("duration_us")},
    ).withColumn("avg_7d_s", F.col("sum_us") / F.col("n") / F.lit(1_000_000.0))
    daily = Window.partitionBy("job_id", "run_date").orderBy(F.col("duration_s").desc())
    return with_avg.select(
        "run_id", "job_id", "duration_s", "avg_7d_s", F.dense_rank().over(daily).cast("int").alias("day_rank")
    )


def slowest_runs_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest runs of each run date (a per-day top-k, limited before the shuffle)."""
    runs = run_summary(_log(spark, data_dir)).where(F.col("duration_s").isNotNull())
    w = Window.partitionBy("run_date").orderBy(F.col("duration_s").desc(), F.col("run_id"))
    return (
        runs.select("run_date", "run_id", "job_id", "duration_s", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= 10)
        .select("run_date", F.col("rank").cast("int"), "run_id", "job_id", "duration_s")
    )


def runs_above_job_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of enabled jobs that took longer than their job's mean duration."""
    # the run table feeds two branches; materializing it once beats aggregating the log twice
    runs = cut_lineage(
        run_summary(_log(spark, data_dir))
        .where(F.col("duration_s").isNotNull() & F.col("job_id").isNotNull())
        .select("run_id", "job_id", "duration_s", "duration_us")
    )
    averages = runs.groupBy("job_id").agg(mean_seconds("duration_us").alias("job_avg_s"))
    enabled = bounded_broadcast(_jobs(spark, data_dir).where("enabled").select("job_id"))
    return (
        runs.join(averages, "job_id")
        .join(enabled, "job_id", "left_semi")
        .where(F.col("duration_s") > F.col("job_avg_s"))
        .select("run_id", "job_id", "duration_s", "job_avg_s")
    )


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs that exceeded their job's service-level minutes."""
    runs = finished_runs(_log(spark, data_dir)).where(F.col("duration_s").isNotNull())
    jobs = bounded_broadcast(
        _jobs(spark, data_dir).where(F.col("sla_minutes").isNotNull()).select("job_id", "sla_minutes")
    )
    limit_s = F.col("sla_minutes") * 60
    return (
        runs.join(jobs, "job_id")
        .where(F.col("duration_s") > limit_s)
        .select(
            "run_id",
            "job_id",
            "outcome",
            "duration_s",
            "sla_minutes",
            (F.col("duration_s") - limit_s).alias("over_s"),
        )
    )


def row_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs whose rows read differ from rows written plus rows rejected."""
    runs = finished_runs(_log(spark, data_dir))
    diff = F.col("lines_read") - F.col("lines_written") - F.col("lines_rejected")
    return runs.where(diff.isNotNull() & (diff != 0)).select(
        "run_id", "job_id", "lines_read", "lines_written", "lines_rejected", diff.alias("diff")
    )


def host_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs started and busy seconds per ETL host and day."""
    runs = run_summary(_log(spark, data_dir))
    return runs.groupBy("host", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("duration_s").alias("finished"),
        F.coalesce(F.sum("duration_us") / F.lit(1_000_000.0), F.lit(0.0)).alias("busy_s"),
    )


def _job_days(runs: DataFrame) -> DataFrame:
    return runs.groupBy("job_id", "run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("outcome") != "open", 1)).alias("finished"),
        F.count(F.when(F.col("outcome") == "end", 1)).alias("succeeded"),
        F.coalesce(F.sum("lines_written"), F.lit(0)).cast("bigint").alias("written"),
    )


def _day_number(run_date: str = "run_date"):
    return F.datediff(F.to_date(F.col(run_date)), F.lit("1970-01-01").cast("date"))


def job_health_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling success rate per job and run date."""
    days = _job_days(run_summary(_log(spark, data_dir))).withColumn("d", _day_number())
    w = Window.partitionBy("job_id").orderBy("d").rangeBetween(-6, 0)
    finished = F.sum("finished").over(w)
    return days.select(
        "job_id",
        "run_date",
        F.sum("runs").over(w).alias("runs_7d"),
        finished.alias("finished_7d"),
        F.when(finished > 0, F.sum("succeeded").over(w) / finished).alias("success_rate_7d"),
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-days whose rows written lie more than three deviations from the previous week's."""
    days = (
        _job_days(run_summary(_log(spark, data_dir)))
        .where(F.col("job_id").isNotNull())
        .withColumn("d", _day_number())
    )
    w = Window.partitionBy("job_id").orderBy("d").rangeBetween(-7, -1)
    # exact integer moments, so mean and deviation do not depend on summation order
    x = F.col("written").cast("decimal(38,0)")
    n, s1, s2 = F.count("written").over(w), F.sum(x).over(w), F.sum(x * x).over(w)
    stats = days.select(
        "job_id", "run_date", "written", n.alias("n_prev"), s1.alias("s1"), s2.alias("s2")
    ).where(F.col("n_prev") >= 3).select(
        "job_id",
        "run_date",
        "written",
        (F.col("s1").cast("double") / F.col("n_prev")).alias("mean_prev"),
        F.sqrt(
            (F.col("n_prev") * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
            / (F.col("n_prev") * F.col("n_prev")).cast("double")
        ).alias("std_prev"),
    )
    z = F.when(F.col("std_prev") != 0, (F.col("written") - F.col("mean_prev")) / F.col("std_prev"))
    return (
        stats.withColumn("z", z)
        .where(F.abs("z") > 3)
        .select("job_id", "run_date", "written", "mean_prev", "std_prev", "z")
    )


def runs_with_job_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged run with its configured job attributes, unknown jobs kept."""
    runs = run_summary(_log(spark, data_dir)).select(
        "run_id", "job_id", strip_ws("job_name").alias("logged_name")
    )
    jobs = bounded_broadcast(
        _jobs(spark, data_dir).select(
            "job_id", F.col("job_name").alias("configured_name"), "layer", "owner", "sla_minutes", "enabled"
        )
    )
    return runs.join(jobs, "job_id", "left").select(
        "run_id",
        "job_id",
        "logged_name",
        "configured_name",
        "layer",
        "owner",
        "sla_minutes",
        "enabled",
        (F.lower("logged_name") == F.lower("configured_name")).alias("name_matches"),
    )


def jobs_never_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured jobs with no row in the run log."""
    # distinct first: map-side de-duplication keeps a busy job from skewing the anti join
    seen = _log(spark, data_dir).select("job_id").where(F.col("job_id").isNotNull()).distinct()
    return (
        _jobs(spark, data_dir)
        .join(seen, "job_id", "left_anti")
        .select("job_id", "job_name", "layer", "enabled")
    )


def jobs_with_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured jobs with at least one failed run, each once, with their failed run count."""
    failed = (
        _log(spark, data_dir)
        .where(normalized_status("status") == "error")
        .groupBy("job_id")
        .agg(F.countDistinct("run_id").alias("failed_runs"))
    )
    return (
        _jobs(spark, data_dir)
        .join(failed, "job_id")
        .select("job_id", "job_name", "layer", "failed_runs")
    )


def _runs_with_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = run_summary(_log(spark, data_dir))
    layers = bounded_broadcast(_jobs(spark, data_dir).select("job_id", "layer"))
    return runs.join(layers, "job_id", "left")


def run_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and rows written rolled up from job-day to job, layer and grand total."""
    runs = _runs_with_layer(spark, data_dir)
    gid = F.col("gid")
    level = F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).otherwise(3).cast("int")
    return (
        runs.rollup("layer", "job_id", "run_date")
        .agg(
            F.grouping_id("layer", "job_id", "run_date").alias("gid"),
            F.count(F.lit(1)).alias("runs"),
            F.coalesce(F.sum("lines_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        )
        .select(level.alias("level"), "layer", "job_id", "run_date", "runs", "rows_written")
    )


def layer_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run outcomes by warehouse layer with every subtotal."""
    runs = _runs_with_layer(spark, data_dir)
    return runs.cube("layer", "outcome").agg(
        F.grouping("layer").cast("int").alias("g_layer"),
        F.grouping("outcome").cast("int").alias("g_outcome"),
        F.count(F.lit(1)).alias("runs"),
    ).select("g_layer", "g_outcome", "layer", "outcome", "runs")


def status_pivot_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per job pivoted by normalized status; jobs with errors or odd statuses only."""
    rows = _log(spark, data_dir).dropDuplicates(["log_id"]).select(
        "job_id", normalized_status("status").alias("s")
    )
    known = ["start", "running", "end", "error", "stop"]
    aggs = [F.count(F.when(F.col("s") == k, 1)).alias(f"{k}_rows") for k in known]
    other = F.count(F.when(F.col("s").isNull() | ~F.col("s").isin(*known), 1)).alias("other_rows")
    return (
        rows.groupBy("job_id")
        .agg(*aggs, other)
        .where((F.col("error_rows") >= 1) | (F.col("other_rows") >= 1))
    )


# A signature line starts with a dotted (class) name followed by ": ".
SIGNATURE_PATTERN = r"^[A-Za-z0-9_$.]*\.[A-Za-z0-9_$.]*: "


def log_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs grouped by the exception line of their error text."""
    rows = (
        _log(spark, data_dir)
        .where((normalized_status("status") == "error") & F.col("log_text").isNotNull())
        .dropDuplicates(["log_id"])
    )
    lines = F.transform(F.split("log_text", "\n"), lambda line: strip_ws(line))
    signature = F.get(F.filter(lines, lambda line: line.rlike(SIGNATURE_PATTERN)), 0)
    return (
        rows.select(signature.alias("signature"), "run_id", "log_ts")
        .groupBy("signature")
        .agg(F.countDistinct("run_id").alias("runs"), F.min("log_ts").alias("first_seen"))
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th-percentile duration per job from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per job and merges partial summaries, so a job
    with a third of all runs costs no more memory than any other; rank error is 1/accuracy.
    """
    runs = run_summary(_log(spark, data_dir)).where(F.col("duration_s").isNotNull() & F.col("job_id").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return runs.groupBy("job_id").agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "job_id", "runs", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s")
    )


def upstream_ready_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run of a configured job: were all its upstream jobs done that day before it began?"""
    jobs = _jobs(spark, data_dir)
    ids = jobs.select("job_id")
    edges = (
        jobs.select("job_id", F.explode("upstream_ids").alias("up_id"))
        .join(ids.withColumnRenamed("job_id", "up_id"), "up_id", "left_semi")
        .distinct()
    )
    runs = cut_lineage(
        run_summary(_log(spark, data_dir))
        .join(bounded_broadcast(ids), "job_id", "left_semi")
        .select("run_id", "job_id", "run_date", "outcome", "start_ts", "end_ts")
    )
    first_ok = (
        runs.where((F.col("outcome") == "end") & F.col("end_ts").isNotNull())
        .groupBy(F.col("job_id").alias("up_id"), "run_date")
        .agg(F.min("end_ts").alias("first_ok"))
    )
    checks = (
        runs.select("run_id", "job_id", "run_date", "start_ts")
        .join(bounded_broadcast(edges), "job_id", "left")
        .join(first_ok, ["up_id", "run_date"], "left")
    )
    ready = F.col("up_id").isNotNull() & (F.col("first_ok") <= F.col("start_ts"))
    return (
        checks.groupBy("run_id", "job_id")
        .agg(
            F.count("up_id").cast("int").alias("upstreams"),
            F.count(F.when(ready, 1)).cast("int").alias("ready_upstreams"),
        )
        .withColumn("ready", F.col("upstreams") == F.col("ready_upstreams"))
    )


def concurrency_peak_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest number of simultaneously active runs in each hour, and runs active in it."""
    runs = finished_runs(_log(spark, data_dir)).where(
        F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    )
    return hourly_concurrency(runs, start="start_ts", end="end_ts")


def overlapping_runs(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of runs of the same job that were active at the same time (double scheduling)."""
    runs = finished_runs(_log(spark, data_dir)).where(
        F.col("end_ts").isNotNull() & F.col("job_id").isNotNull() & F.col("start_ts").isNotNull()
    )
    return overlapping_pairs(
        runs, id_col="run_id", start="start_ts", end="end_ts", keys=["job_id"], bucket_seconds=bucket_seconds
    ).select("job_id", F.col("run_id_a").alias("run_a"), F.col("run_id_b").alias("run_b"), "overlap_s")
