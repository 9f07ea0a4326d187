"""Approximate reports checked against exact answers computed in Python."""

import math
from collections import defaultdict

import pytest

from warehouse_etl.operators.runs import run_summary
from warehouse_etl.plans import run_reports

from .conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_percentiles_within_rank_bounds(spark, sf):
    d = data_dir(sf)
    runs = run_summary(spark.read.parquet(f"{d}/run_log.parquet")).where("duration_s IS NOT NULL AND job_id IS NOT NULL").collect()
    by_job = defaultdict(list)
    for r in runs:
        by_job[r.job_id].append(r.duration_s)
    got = {r.job_id: r for r in run_reports.approx_duration_percentiles(spark, d).collect()}
    assert set(got) == set(by_job)
    for job, vals in by_job.items():
        vals.sort()
        n = len(vals)
        assert got[job].runs == n
        for q, v in ((0.5, got[job].p50_s), (0.95, got[job].p95_s)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v in vals[lo - 1:hi], (job, q, v)
