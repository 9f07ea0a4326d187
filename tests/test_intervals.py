"""Interval operators against brute force on made-up intervals with awkward edges."""

import datetime
import random

from warehouse_etl.operators.intervals import bucketed_interval_join, hourly_concurrency, overlapping_pairs

BASE = datetime.datetime(2026, 3, 1)


def _intervals(n=250, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = BASE + datetime.timedelta(minutes=rnd.choice([0, 60, 120, rnd.randint(0, 3000)]))
        length = rnd.choice([0, 60, 3600, 7200, rnd.randint(1, 20000), 86400 * 2])  # seconds
        rows.append((rnd.choice([1, 1, 2]), i, start, start + datetime.timedelta(seconds=length)))
    return rows


def test_overlapping_pairs(spark):
    rows = _intervals()
    df = spark.createDataFrame(rows, "job bigint, id bigint, s timestamp_ntz, e timestamp_ntz")
    got = {(r.id_a, r.id_b): round(r.overlap_s, 6)
           for r in overlapping_pairs(df, id_col="id", start="s", end="e", keys=["job"], bucket_seconds=3600).collect()}
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1] and a[2] < a[3] and b[2] < b[3] and a[2] < b[3] and b[2] < a[3]:
                expected[(a[1], b[1])] = round((min(a[3], b[3]) - max(a[2], b[2])).total_seconds(), 6)
    assert got == expected


def test_point_in_interval_join(spark):
    rows = _intervals()
    rnd = random.Random(3)
    points = [(rnd.choice([1, 2]), j, BASE + datetime.timedelta(seconds=rnd.randint(0, 200000))) for j in range(300)]
    iv = spark.createDataFrame(rows, "job bigint, id bigint, s timestamp_ntz, e timestamp_ntz")
    pt = spark.createDataFrame(points, "job bigint, p bigint, t timestamp_ntz")
    got = {(r.p, r.id) for r in bucketed_interval_join(pt, iv, point="t", start="s", end="e", keys=["job"], bucket_seconds=1800).collect()}
    expected = {(p[1], i[1]) for p in points for i in rows if p[0] == i[0] and i[2] <= p[2] <= i[3]}
    assert got == expected


def test_hourly_concurrency(spark):
    rows = _intervals()
    df = spark.createDataFrame(rows, "job bigint, id bigint, s timestamp_ntz, e timestamp_ntz")
    got = {r.hour_start: (r.peak, r.runs) for r in hourly_concurrency(df, start="s", end="e").collect()}
    live = [r for r in rows if r[2] < r[3]]
    hours = set()
    for r in live:
        h = r[2].replace(minute=0, second=0, microsecond=0)
        while h < r[3]:
            hours.add(h)
            h += datetime.timedelta(hours=1)
    expected = {}
    for h in hours:
        nxt = h + datetime.timedelta(hours=1)
        instants = {h} | {t for r in live for t in (r[2], r[3]) if h <= t < nxt}
        peak = max(sum(1 for r in live if r[2] <= t < r[3]) for t in instants)
        runs = sum(1 for r in live if r[2] < nxt and r[3] > h)
        expected[h] = (peak, runs)
    assert got == expected
