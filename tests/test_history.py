from datetime import date

import pytest

from warehouse_etl.operators.history import OPEN_END, apply_snapshot

SCHEMA = "k long, city string, n double"


def take(spark, table, day, rows):
    apply_snapshot(spark, table, spark.createDataFrame(rows, SCHEMA), date(2024, 1, day), key="k")
    return [(r["k"], r["city"], r["valid_from"].day, None if r["valid_to"] == OPEN_END else r["valid_to"].day, r["is_current"])
            for r in spark.table(table).orderBy("k", "valid_from").collect()]


def test_history_follows_snapshots(spark):
    table = "dim.places"
    assert take(spark, table, 1, [(1, "A", 1.0), (2, None, None), (3, "C", 1.0)]) == [(1, "A", 1, None, True), (2, None, 1, None, True), (3, "C", 1, None, True)]
    second = [(1, "B", 1.0), (2, None, None)]
    expected = {(1, "A", 1, 2, False), (1, "B", 2, None, True), (2, None, 1, None, True), (3, "C", 1, 2, False)}
    assert set(take(spark, table, 2, second)) == expected
    assert set(take(spark, table, 2, second)) == expected  # again
    corrected = [(1, "A", 1.0), (2, None, None), (3, "C", 1.0)]
    assert set(take(spark, table, 2, corrected)) == {(1, "A", 1, None, True), (2, None, 1, None, True), (3, "C", 1, None, True)}
    take(spark, table, 2, second)
    returned = take(spark, table, 5, [(3, "C", 1.0), (2, None, None)])
    assert set(returned) == {(1, "A", 1, 2, False), (1, "B", 2, 5, False), (2, None, 1, None, True), (3, "C", 1, 2, False), (3, "C", 5, None, True)}
    with pytest.raises(ValueError):
        take(spark, table, 4, second)
    with pytest.raises(ValueError):
        take(spark, table, 6, [(1, "A", 1.0), (1, "B", 1.0)])
    assert all(not r[4] for r in take(spark, table, 7, []))


def test_a_stopped_run_is_repaired(spark, monkeypatch):
    from warehouse_etl.operators import history

    table, write, calls = "dim.stopped", history.overwrite_partitions, []

    def stops(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write(*args)

    take(spark, table, 1, [(1, "A", 1.0), (2, "B", 1.0)])
    monkeypatch.setattr(history, "overwrite_partitions", stops)
    with pytest.raises(RuntimeError):
        take(spark, table, 2, [(1, "Z", 1.0)])
    monkeypatch.undo()
    assert set(take(spark, table, 2, [(1, "Z", 1.0)])) == {(1, "A", 1, 2, False), (1, "Z", 2, None, True), (2, "B", 1, 2, False)}
