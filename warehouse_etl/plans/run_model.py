"""Predict whether a run will end in error, and score the runs that are still open.

Features per run: its job with layer and kind, its host, the hour it started, and its job's recent
history (share of errors among the runs that ended in the seven days before this run started, and
failures among those of the last day). Runs that were still going at that moment do not count, so
a run is judged by what was known when it started. A logistic regression is trained with Spark ML
on finished runs; everything stays distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.operators.ordered import trailing_time_window
from warehouse_etl.operators.runs import run_summary
from warehouse_etl.session import bounded_broadcast, cut_lineage
from warehouse_etl.sources.tables import read_table

DAY_US = 24 * 3600 * 1_000_000
CATEGORIES = ("job", "host", "layer", "kind")


def run_features(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per run with its features and, for finished runs, the label (1 = error).

    Every run is two moments: its start, when the history is read, and just after its end, when
    its outcome joins the history. One pass over week-sliced windows serves both spans.
    """
    error = (F.col("outcome") == "error").cast("int")
    finished = (F.col("outcome") != "open") & F.col("end_ts").isNotNull()
    just_after_end = F.timestamp_add("MICROSECOND", F.lit(1), F.col("end_ts"))
    start = F.struct(F.col("start_ts").alias("at"), F.lit(0).alias("ended"), F.lit(0).alias("failed"))
    end = F.struct(just_after_end.alias("at"), F.lit(1).alias("ended"), error.alias("failed"))
    moments = run_summary(log).select(
        "run_id", "job_id", "host", "outcome", "start_ts", F.inline(F.when(finished, F.array(start, end)).otherwise(F.array(start)))
    )
    with_history = trailing_time_window(
        moments,
        keys=["job_id"],
        ts="at",
        span_us=7 * DAY_US,
        aggregates={"ended_7d": F.sum("ended"), "failed_7d": F.sum("failed"), "failed_1d": F.sum("failed")},
        shorter_spans={"failed_1d": DAY_US},
    ).where("ended = 0")
    attributes = bounded_broadcast(jobs.select("job_id", "layer", "kind").dropDuplicates(["job_id"]))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    return with_history.join(attributes, "job_id", "left").select(
        "run_id",
        "job_id",
        "host",
        "outcome",
        F.when(F.col("outcome") != "open", error.cast("double")).alias("label"),
        F.coalesce(F.hour("start_ts"), F.lit(0)).cast("double").alias("start_hour"),
        text("job_id").alias("job_key"),
        text("host").alias("host_key"),
        text("layer").alias("layer_key"),
        text("kind").alias("kind_key"),
        F.when(F.col("ended_7d") > 0, F.col("failed_7d") / F.col("ended_7d")).otherwise(0.0).alias("recent_error_rate"),
        F.coalesce(F.col("failed_1d"), F.lit(0)).cast("double").alias("failures_last_day"),
        "start_ts",
    )


def failure_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCols=[f"{c}_key" for c in CATEGORIES], outputCols=[f"{c}_ix" for c in CATEGORIES], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep"),
            VectorAssembler(
                inputCols=[*[f"{c}_vec" for c in CATEGORIES], "start_hour", "recent_error_rate", "failures_last_day"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def train(features: DataFrame):
    return failure_pipeline().fit(features.where(F.col("label").isNotNull()))


def run_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error probability for every open run, from a model trained on the finished ones."""
    features = cut_lineage(run_features(read_table(spark, data_dir, "run_log"), read_table(spark, data_dir, "etl_jobs")))
    model = train(features)
    scored = model.transform(features.where(F.col("label").isNull()))
    p = vector_to_array("probability")[1]
    return scored.select(
        "run_id", "job_id", "host", F.col("start_hour").cast("int").alias("start_hour"),
        "recent_error_rate", p.alias("p_error"), (F.col("prediction") == 1.0).alias("predicted_error"),
    )
