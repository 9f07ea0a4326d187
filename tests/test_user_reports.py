import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same
from warehouse_etl.operators.asof import with_latest_before
from warehouse_etl.operators.daily_sketches import distinct_between, summarize_days, trailing_distinct
from warehouse_etl.plans import expected_sql, user_reports

START = datetime(2024, 1, 1)


def test_latest_event_before_each_fact(spark):
    rng = random.Random(3)
    # one key holds half of the rows; few distinct times, so many rows share one
    key = lambda: rng.choice([1, 1, 1, 2, 3, None])
    at = lambda: rng.choice([None] + [START + timedelta(minutes=20 * rng.randrange(600)) for _ in range(12)])
    facts = [(i, key(), at()) for i in range(300)] + [(0, 1, START)] * 2
    events = [(rng.choice([None, *range(50)]), key(), at()) for _ in range(200)]
    events += events[:20]

    def latest(k, t):
        known = [(e[2], -1 if e[0] is None else e[0]) for e in events if k is not None and e[1] == k and t and e[2] and e[2] < t]
        found = max(known, default=None)
        return (None, None) if found is None else (None if found[1] < 0 else found[1], found[0])

    left = spark.createDataFrame(facts, "id long, k long, t timestamp_ntz")
    right = spark.createDataFrame(events, "id long, k long, t timestamp_ntz")
    joined = with_latest_before(left, right, key="k", ts="t", tie_break="id", columns={"event": "id", "event_t": "t"})
    assert joined.columns == ["id", "k", "t", "event", "event_t"]
    expected = sorted([(*f, *latest(f[1], f[2])) for f in facts], key=repr)
    assert sorted([tuple(r) for r in joined.collect()], key=repr) == expected
    assert with_latest_before(left.limit(0), right, key="k", ts="t", tie_break="id", columns={"event": "id"}).collect() == []
    alone = with_latest_before(left, right.limit(0), key="k", ts="t", tie_break="id", columns={"event": "id"})
    assert alone.count() == len(facts) and alone.where("event IS NOT NULL").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchases_and_clicks(spark, folder):
    assert_same(user_reports.purchase_last_click(spark, data_dir(folder)), data_dir(folder), expected_sql.statement("purchase_last_click"))


def test_daily_summaries(spark):
    table = "dws.visitors"
    day = lambda n: date(2024, 2, n)
    rows = lambda n, users: spark.range(*users).select(F.lit(day(n)).alias("d"), F.col("id").alias("u"))
    visits = rows(1, (0, 3000)).unionByName(rows(2, (1000, 5000))).unionByName(rows(9, (0, 10)))
    summarize_days(visits.unionByName(visits).unionByName(rows(1, (0, 1)).select("d", F.lit(None).cast("long").alias("u"))), table, day="d", value="u")
    close = lambda exact: pytest.approx(exact, rel=0.05)
    assert distinct_between(spark, table, day(1), day(2)) == close(5000)
    assert distinct_between(spark, table, day(3), day(8)) == 0
    found = {(r["day"].day, r["window_days"]): r["estimate"] for r in trailing_distinct(spark.table(table), [1, 8]).collect()}
    assert found == {(1, 1): close(3000), (1, 8): close(3000), (2, 1): close(4000), (2, 8): close(5000), (9, 1): close(10), (9, 8): close(4010)}
    summarize_days(rows(2, (0, 100)), table, day="d", value="u")  # the second day again, corrected
    assert distinct_between(spark, table, day(2), day(2)) == close(100)
    assert distinct_between(spark, table, day(1), day(1)) == close(3000)
    assert spark.table(table).agg(F.max(F.length("summary"))).first()[0] < 1 << 15


def test_active_users_are_near_the_exact_numbers(spark):
    days = spark.read.parquet(f"{data_dir()}/events.parquet").select(F.to_date("ts").alias("day"), "user_id").dropna().distinct().collect()
    users = {}
    for r in days:
        users.setdefault(r["day"], set()).add(r["user_id"])
    found = user_reports.active_users_trailing(spark, data_dir()).collect()
    assert len(found) == 3 * len(users)
    for r in found:
        exact = len(set().union(*(users.get(r["day"] - timedelta(n), set()) for n in range(r["window_days"]))))
        assert r["active_users"] == pytest.approx(exact, rel=0.05)
