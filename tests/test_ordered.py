"""Time-sliced ordered operators against plain Python, on made-up runs that cross slice edges."""

import datetime
import random

from pyspark.sql import functions as F

from warehouse_etl.operators.ordered import prefix_count_before, trailing_time_window

WEEK_US = 7 * 24 * 3600 * 1_000_000


def _runs(n=600, seed=7):
    rnd = random.Random(seed)
    base = datetime.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        job = rnd.choice([1, 1, 1, 2, 3])  # job 1 is hot on purpose
        # starts cluster around midnights and week edges; some share a start time
        day = rnd.randint(0, 40)
        minute = rnd.choice([0, 1, 1439, 1438, rnd.randint(0, 1439)])
        start = base + datetime.timedelta(days=day, minutes=minute)
        rows.append((job, i, start, rnd.random() < 0.4, rnd.random() * 100))
    return rows


def test_prefix_count_before_matches_python(spark):
    rows = _runs()
    df = spark.createDataFrame(rows, "job bigint, run bigint, ts timestamp_ntz, bad boolean, x double")
    got = {r.run: r.n for r in prefix_count_before(
        df, keys=["job"], order=["ts", "run"], ts="ts", flag=F.col("bad"), out="n").collect()}
    expected = {}
    for job in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == job), key=lambda r: (r[2], r[1]))
        count = 0
        for r in seq:
            expected[r[1]] = count
            count += int(r[3])
    assert got == expected


def test_trailing_window_matches_python(spark):
    rows = _runs()
    df = spark.createDataFrame(rows, "job bigint, run bigint, ts timestamp_ntz, bad boolean, x double")
    out = trailing_time_window(df, keys=["job"], ts="ts", span_us=WEEK_US,
                               aggregates={"s": F.sum("x"), "c": F.count("x")}).collect()
    got = {r.run: (round(r.s, 6), r.c) for r in out}
    week = datetime.timedelta(days=7)
    expected = {}
    for r in rows:
        frame = [o for o in rows if o[0] == r[0] and r[2] - week <= o[2] <= r[2]]
        expected[r[1]] = (round(sum(o[4] for o in frame), 6), len(frame))
    assert got == expected


def test_trailing_window_never_adds_up_a_frame_again(spark, capsys):
    """A frame that moves with each row costs the square of a busy job's runs; running totals do not."""
    df = spark.createDataFrame(_runs(20), "job bigint, run bigint, ts timestamp_ntz, bad boolean, x double")
    trailing_time_window(df, keys=["job"], ts="ts", span_us=WEEK_US, aggregates={"s": F.sum("x")}).explain()
    frames = capsys.readouterr().out.split("specifiedwindowframe(RangeFrame, ")[1:]
    assert frames and all(f.startswith("unboundedpreceding") for f in frames)
