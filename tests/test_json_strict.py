"""Strict JSON typing of landed lines; the lines are made up for the test."""
from warehouse_etl.sources.ingest import typed_json

SCHEMA = "event_id bigint, run_id bigint, job string, tags array<string>, retry boolean, dt string"


def test_typed_json_rules(spark):
    lines = [
        '{"event_id": 1, "run_id": 2, "job": "a", "tags": ["x"], "retry": true, "dt": "2026-03-01"}',
        '{"event_id": 1.0, "run_id": 2}',
        '{"event_id": "1", "run_id": 2}',
        '{"event_id": 12345678901234567890}',
        '{"job": 5}',
        '{"tags": ["a", 1]}',
        '[1, 2]',
        '{bad',
        '{"event_id": 3} trailing',
        '{"event_id": 4, "event_id": 5, "extra": {"x": 1}}',
        '   ',
        '{"job": " Mixed 中文 "}',
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, value string")
    got = {r.n: r for r in typed_json(df, __import__("pyspark.sql.types", fromlist=["StructType"]).StructType.fromDDL(SCHEMA)).collect()}
    assert got[0]._corrupt_record is None and got[0].tags == ["x"] and got[0].retry is True
    for bad in (1, 2, 3, 4, 5, 6, 7, 8):
        assert got[bad]._corrupt_record == lines[bad], bad
        assert got[bad].event_id is None
    assert got[9]._corrupt_record is None and got[9].event_id == 5
    assert 10 not in got
    assert got[11].job == " Mixed 中文 "
