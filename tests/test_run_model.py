"""The failure classifier learns a planted signal and sees nothing that happened after a run's start."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from warehouse_etl.plans import run_model

from .conftest import data_dir

LOG = (
    "log_id bigint, run_id bigint, parent_run_id bigint, job_id bigint, job_name string, status string, host string, "
    "run_date string, start_ts timestamp_ntz, end_ts timestamp_ntz, log_ts timestamp_ntz, lines_read bigint, "
    "lines_written bigint, lines_rejected bigint"
)
JOBS = "job_id bigint, layer string, kind string"
START = datetime(2026, 3, 1)


def _run(run_id, job_id, host, status, start, minutes):
    end = start + timedelta(minutes=minutes)
    return (run_id, run_id, None, job_id, f"job{job_id}", status, host, str(start.date()), start, end, end, 1, 1, 0)


def test_history_holds_only_runs_that_had_ended(spark):
    rows = [
        _run(1, 7, "a", "error", START, 10),
        _run(2, 7, "a", "error", START + timedelta(minutes=5), 600),  # still going when run 3 starts
        _run(3, 7, "a", "end", START + timedelta(minutes=20), 0),
        _run(4, 7, "a", "end", START + timedelta(days=2), 1),
        _run(5, 8, None, "end", START + timedelta(days=2), 1),
    ]
    feats = run_model.run_features(spark.createDataFrame(rows, LOG), spark.createDataFrame([(7, "ods", None)], JOBS))
    got = {r.run_id: (round(r.recent_error_rate, 3), r.failures_last_day) for r in feats.collect()}
    assert got == {1: (0.0, 0.0), 2: (0.0, 0.0), 3: (1.0, 1.0), 4: (0.667, 0.0), 5: (0.0, 0.0)}


def test_planted_signal_beats_the_majority(spark):
    # made-up runs: those on host "worn" fail nine times out of ten, others once in ten
    rnd = random.Random(3)
    rows = []
    for i in range(1200):
        host = rnd.choice(["worn", "sound", "new"])
        failed = rnd.random() < (0.9 if host == "worn" else 0.1)
        rows.append(_run(i, i % 5, host, "error" if failed else "end", START + timedelta(minutes=30 * i), 5))
    jobs = spark.createDataFrame([(k, "ods", "sql") for k in range(5)], JOBS)
    feats = run_model.run_features(spark.createDataFrame(rows, LOG), jobs)
    model = run_model.train(feats.where("run_id < 900"))
    right, failures = model.transform(feats.where("run_id >= 900")).select(
        F.avg((F.col("prediction") == F.col("label")).cast("double")), F.avg("label")
    ).first()
    assert right > max(failures, 1 - failures) + 0.1


def test_scores_open_runs(spark):
    rows = run_model.run_failure_classifier(spark, data_dir("sf0.01")).collect()
    assert rows and all(0.0 <= r.p_error <= 1.0 for r in rows)
