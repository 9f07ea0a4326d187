"""Landed JSON verdicts and flat rows against Python's own JSON parser on the same lines."""

import datetime
import json
import re

import pytest

from .conftest import data_dir


def _reject(_):
    raise ValueError("non-standard number")


def _parse(line):
    try:
        return True, json.loads(line, parse_constant=_reject)
    except (ValueError, RecursionError):
        return False, None


def _is_long(x):
    return type(x) is int and -(2**63) <= x < 2**63


def _real_date(s):
    if not isinstance(s, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return False
    try:
        datetime.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def _verdict(line):
    ok, obj = _parse(line)
    if not ok:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    if _is_long(obj.get("event_id")) and _is_long(obj.get("run_id")) and _real_date(obj.get("dt")):
        return "good"
    return "bad_field"


def _walk(obj, prefix, out):
    for k, v in obj.items():
        path = k if prefix is None else f"{prefix}.{k}"
        if isinstance(v, bool):
            t = "boolean"
        elif isinstance(v, int):
            t = "integer"
        elif isinstance(v, float):
            t = "float"
        elif isinstance(v, str):
            t = "string"
        elif v is None:
            t = "null"
        elif isinstance(v, list):
            t = "array"
        else:
            t = "object"
        out.add((path, t))
        if t == "object":
            _walk(v, path, out)


DECLARED = {
    "event_id": "long", "run_id": "long", "job": "str", "event": "str", "ts": "str", "host": "str",
    "msg": "str", "tags": "strs", "retry": "bool", "dt": "str",
}


def _typed_ok(kind, v):
    if v is None:
        return True
    if kind == "long":
        return _is_long(v)
    if kind == "str":
        return isinstance(v, str)
    if kind == "bool":
        return isinstance(v, bool)
    if kind == "strs":
        return isinstance(v, list) and all(x is None or isinstance(x, str) for x in v)
    return False


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_strict_json_load_matches_python(spark, sf, tmp_path):
    from warehouse_etl.session import target_table
    from warehouse_etl.plans.loads import RUN_EVENTS_COLUMNS, load_run_events

    d = data_dir(sf)
    rows = spark.read.parquet(f"{d}/json_lines.parquet").dropDuplicates(["file_name", "line_no"]).collect()
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    expected = []
    for i, (name, lines) in enumerate(sorted(files.items())):
        lines.sort()
        (tmp_path / f"f{i}.jsonl").write_text("\n".join(t for _, t in lines), encoding="utf-8", newline="")
        for _, line in lines:
            if line.strip() == "":
                continue
            ok, obj = _parse(line)
            good = ok and isinstance(obj, dict) and all(_typed_ok(kind, obj.get(k)) for k, kind in DECLARED.items())
            if good:
                expected.append(tuple(obj.get(k) if k != "tags" else (tuple(obj["tags"]) if obj.get("tags") is not None else None)
                                      for k in RUN_EVENTS_COLUMNS if k != "_corrupt_record") + (None,))
            else:
                expected.append((None,) * 10 + (line,))
    table = target_table(spark, None, f"jsonload.events_{sf.replace('.', '_')}")
    got_rows = load_run_events(spark, str(tmp_path), table).collect()
    got = [tuple(r[k] if k != "tags" else (tuple(r["tags"]) if r["tags"] is not None else None)
                 for k in RUN_EVENTS_COLUMNS if k != "_corrupt_record") + (r["_corrupt_record"],) for r in got_rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
