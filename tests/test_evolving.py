import json

import pytest

from warehouse_etl.sources import evolving
from warehouse_etl.sources.ingest import CORRUPT


@pytest.fixture
def load(spark, tmp_path):
    def run(table, part, *lines):
        folder = tmp_path / part
        folder.mkdir(exist_ok=True)
        text = "\n".join(x if isinstance(x, str) else json.dumps(x) for x in lines)
        (folder / "lines.jsonl").write_text(text, encoding="utf-8")
        df = evolving.ingest_evolving_json(spark, f"file:{folder}", table, part, location=f"file:{tmp_path}/{table}")
        return sorted((r.asDict(recursive=True) for r in df.collect()), key=lambda r: (r["load_day"], str(r.get("id"))))

    return run


def values(rows, *names):
    return [tuple(r[n] for n in names) for r in rows]


def test_columns_follow_the_lines(spark, load):
    table = "ods.evolving"
    first = [{"id": 1, "n": 5, "m": {"rows": 7}, "tags": None}, {"id": 2, "n": None, "m": None}]
    rows = load(table, "d1", *first)
    assert values(rows, "id", "n", "m", CORRUPT) == [(1, 5, {"rows": 7}, None), (2, None, None, None)] and "tags" not in rows[0]

    rows = load(table, "d2", {"id": 3, "n": 6, "tags": ["a"]})  # a new column
    assert values(rows, "id", "n", "tags") == [(1, 5, None), (2, None, None), (3, 6, ["a"])]

    later = [{"id": 4, "n": 0.5, "m": {"rows": "many", "ms": 3}, "steps": [{"p": 1}]}, "{bad"]
    rows = load(table, "d3", *later)  # wider numbers, a nested field, a number that becomes text
    expected = [
        (1, 5.0, {"rows": "7", "ms": None}, None), (2, None, None, None), (3, 6.0, None, None),
        (4, 0.5, {"rows": "many", "ms": 3}, None), (None, None, None, "{bad"),
    ]
    assert values(rows, "id", "n", "m", CORRUPT) == expected
    assert load(table, "d3", *later) == rows  # again
    assert values(load(table, "d1", *first), "id", "n", "m", CORRUPT) == expected
    assert load(table, "d4", "", "  ") == rows

    rows = load(table, "d5", {"id": 2**70, "steps": [{"p": 1.5, "q": True}]}, {"id": 9, "m": "not an object"})
    assert {int(r["id"]) for r in rows if r["id"] is not None} == {1, 2, 3, 4, 9, 2**70}
    assert [r["steps"] for r in rows if r["steps"]] == [[{"p": 1.0, "q": None}], [{"p": 1.5, "q": True}]]
    assert [json.loads(r[CORRUPT])["id"] for r in rows if r["load_day"] == "d5" and r[CORRUPT]] == [9]


def test_odd_loads(spark, load):
    assert load("ods.evolving_odd", "d0", "") == []
    assert values(load("ods.evolving_odd", "d1", "{bad", "plain"), CORRUPT) == [("{bad",), ("plain",)]
    assert values(load("ods.evolving_odd", "d2", {"id": 1}), "id", CORRUPT) == [(None, "{bad"), (None, "plain"), (1, None)]
    with pytest.raises(ValueError):
        load("ods.evolving_odd", "d3", {"load_day": "x"})
    with pytest.raises(ValueError):
        load("no_database", "d1", {"id": 1})


def test_a_load_stopped_while_types_change_is_repaired(spark, load, monkeypatch):
    table = "ods.evolving_stopped"
    load(table, "d1", {"id": 1, "n": 1})
    sql = type(spark).sql

    def stops(session, statement, *args, **kwargs):
        if "__next RENAME" in statement:
            raise RuntimeError("stopped")
        return sql(session, statement, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stops)
    with pytest.raises(RuntimeError):
        load(table, "d2", {"id": 2, "n": 2.5})
    monkeypatch.undo()
    assert not spark.catalog.tableExists(table)
    assert values(load(table, "d2", {"id": 2, "n": 2.5}), "id", "n") == [(1, 1.0), (2, 2.5)]
