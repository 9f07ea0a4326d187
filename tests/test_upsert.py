"""Keyed upserts: order-independent, idempotent, and with a bounded number of buckets."""

import random

import pytest

from warehouse_etl.operators.upsert import BUCKET, upsert_latest
from warehouse_etl.session import target_table

SCHEMA = "k bigint, t bigint, v string"


def _rows(keys, seed):
    rnd = random.Random(seed)
    return [(k, rnd.randint(0, 50), f"v{rnd.randint(0, 9)}") for k in keys for _ in range(3)]


def _final(spark, table):
    return sorted(tuple(r) for r in spark.table(table).drop(BUCKET).collect())


def _expected(rows):
    best = {}
    for k, t, v in rows:
        if k not in best or (t, v) > best[k][1:]:
            best[k] = (k, t, v)
    return sorted(best.values())


def test_laws_and_bucket_counts(spark):
    rnd = random.Random(5)
    batches = [_rows(range(i * 40, i * 40 + 50), i) for i in range(4)]  # growing keys, overlapping batches
    everything = [r for b in batches for r in b]
    for by_range in (True, False):
        a = target_table(spark, None, f"ups.a_{int(by_range)}")
        for b in batches:
            upsert_latest(spark, a, spark.createDataFrame(b, SCHEMA), key="k", order=["t", "v"], by_range=by_range)
        assert _final(spark, a) == _expected(everything)
        upsert_latest(spark, a, spark.createDataFrame(batches[1] + batches[1], SCHEMA), key="k", order=["t", "v"], by_range=by_range)
        assert _final(spark, a) == _expected(everything)
        c = target_table(spark, None, f"ups.c_{int(by_range)}")
        for b in reversed(batches):
            upsert_latest(spark, c, spark.createDataFrame(b, SCHEMA), key="k", order=["t", "v"], by_range=by_range)
        assert _final(spark, c) == _expected(everything)
    grow = spark.table("ups.a_1").select(BUCKET).distinct().count()
    assert grow <= len(batches) + 1
    scattered = [(rnd.getrandbits(62), 1, "x") for _ in range(500)]
    s = target_table(spark, None, "ups.scattered")
    upsert_latest(spark, s, spark.createDataFrame(scattered[:250], SCHEMA), key="k", order=["t", "v"], by_range=True)
    upsert_latest(spark, s, spark.createDataFrame(scattered[250:], SCHEMA), key="k", order=["t", "v"], by_range=True)
    assert spark.table(s).count() == 500
    assert spark.table(s).select(BUCKET).distinct().count() <= 4


def test_a_stop_while_the_table_is_made_leaves_one_row_per_key(spark, monkeypatch):
    from warehouse_etl.operators import upsert

    table = target_table(spark, None, "ups.stopped")
    first, more = _rows(range(100), 1), _rows(range(50, 300), 2)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(upsert, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert_latest(spark, table, spark.createDataFrame(first, SCHEMA), key="k", order=["t", "v"], by_range=True)
    for batch in (more, first, first):
        upsert_latest(spark, table, spark.createDataFrame(batch, SCHEMA), key="k", order=["t", "v"], by_range=True)
    assert _final(spark, table) == _expected(first + more)


def test_range_buckets_of_another_table_are_refused(spark):
    table = target_table(spark, None, "ups.foreign")
    spark.createDataFrame([(1, 1, "a", 0)], SCHEMA + f", {BUCKET} bigint").write.partitionBy(BUCKET).saveAsTable(table)
    with pytest.raises(ValueError, match="range buckets are unknown"):
        upsert_latest(spark, table, spark.createDataFrame([(2, 1, "b")], SCHEMA), key="k", order=["t", "v"], by_range=True)
