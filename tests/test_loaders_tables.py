"""Loaders and table writes on small files and rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from warehouse_etl.operators.tables import check_target, overwrite_partitions, write_table
from warehouse_etl.session import target_table
from warehouse_etl.sources.ingest import LoadFailed, ingest, ingest_json, ingest_text, ingest_text_files


def _write(path, text):
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_json_permissive_load_keeps_bad_lines(spark, tmp_path):
    _write(tmp_path / "a.json",
           '{"id": 1, "amount": 2, "paid": true, "tags": ["a", "b"], "buyer": {"city": "北京"}, "dt": "2024-01-01"}\n'
           '{"id": 2, "amount": 2.5, "tags": [], "buyer": null, "dt": "2024-01-02"}\n{bad\n')
    table = target_table(spark, None, "fx.json_load")
    ingest_json(spark, str(tmp_path), table)
    df = spark.table(table)
    assert dict(df.dtypes)["amount"] == "double" and dict(df.dtypes)["buyer"] == "struct<city:string>"
    rows = df.orderBy("id").collect()
    assert len(rows) == 3 and rows[0]._corrupt_record == "{bad" and rows[1].buyer.city == "北京"


def test_json_dispatch_paths_and_errors(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    _write(empty / "e.json", "")
    with pytest.raises(LoadFailed):
        ingest_json(spark, str(empty), target_table(spark, None, "fx.empty"))
    data = tmp_path / "data"
    data.mkdir()
    _write(data / "a.json", '{"id": 1}\n{"id": 2}\n')
    a, b = target_table(spark, None, "fx.by_json"), target_table(spark, None, "fx.by_uri")
    ingest(spark, str(data), a, kind="JSON")
    ingest(spark, "file://" + str(data), b, kind="jsonfile")
    assert spark.table(a).count() == spark.table(b).count() == 2
    with pytest.raises(ValueError):
        ingest(spark, str(data), "fx.xml", kind="xml")


@pytest.mark.parametrize("bad", ["t", "a.b.c", "", "x. y.z"])
def test_target_checked_before_reading(spark, bad):
    with pytest.raises(ValueError):
        check_target(bad)
    with pytest.raises(ValueError):
        ingest_text(spark, "/nonexistent/path/never/read", bad)


def test_text_load_keeps_text_as_is(spark, tmp_path):
    # made-up lines: quotes, \N, spaces and Chinese text stay as written
    _write(tmp_path / "a.tsv", '001\tapple\t2024-01-01\n2\t\t\n3\t"pear\t\\N\n4\t 梨 \tx\r\n')
    table = target_table(spark, None, "fx.text")
    ingest_text(spark, str(tmp_path), table)
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert rows == [("001", "apple", "2024-01-01"), ("2", "", ""), ("3", '"pear', "\\N"), ("4", " 梨 ", "x")]


def test_text_load_fails_on_other_width_and_writes_nothing(spark, tmp_path):
    good, bad = tmp_path / "good", tmp_path / "bad"
    good.mkdir()
    bad.mkdir()
    _write(good / "a.tsv", "1\tx\n")
    _write(bad / "b.tsv", "1\tx\n2\tx\ty\n")
    table = target_table(spark, None, "fx.width")
    ingest_text(spark, str(good), table, width=2)
    with pytest.raises(LoadFailed):
        ingest_text(spark, str(bad), table, width=2)
    assert spark.table(table).count() == 1
    both = tmp_path / "both"
    both.mkdir()
    _write(both / "a.tsv", "1\tx\n\n")
    _write(both / "b.tsv", "3\ty\n4\tz\n")
    table2 = target_table(spark, None, "fx.files")
    failed = ingest_text_files(spark, str(both), table2, width=2).collect()
    assert [r.file.endswith("a.tsv") for r in failed] == [True]
    assert sorted(r._1 for r in spark.table(table2).collect()) == ["3", "4"]


def _base(spark):
    return spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2")], "id bigint, note string, dt string")


def test_write_modes(spark):
    incoming = spark.createDataFrame([(3, "c", "d2")], "id bigint, note string, dt string")
    t = target_table(spark, None, "fx.modes")
    write_table(_base(spark), t, partition_by="dt")
    write_table(incoming.select("note", "dt", "id"), t, partition_by="dt")
    assert sorted(r.id for r in spark.table(t).collect()) == [1, 2, 3]
    write_table(incoming, t, mode="overwrite", partition_by="dt")
    assert [r.id for r in spark.table(t).collect()] == [3]
    t2 = target_table(spark, None, "fx.modes2")
    write_table(_base(spark), t2, partition_by="dt")
    write_table(incoming, t2, mode="ignore", partition_by="dt")
    assert sorted(r.id for r in spark.table(t2).collect()) == [1, 2]
    with pytest.raises(Exception):
        write_table(incoming, t2, mode="error", partition_by="dt")
    overwrite_partitions(spark, incoming, t2)
    assert sorted(r.id for r in spark.table(t2).collect()) == [1, 3]


def test_mismatched_appends_fail_and_leave_table(spark):
    t = target_table(spark, None, "fx.strict")
    write_table(_base(spark), t, partition_by="dt")
    incoming = spark.createDataFrame([(3, "c", "d2")], "id bigint, note string, dt string")
    with pytest.raises(Exception):
        write_table(incoming.withColumn("extra", F.lit(1)), t, partition_by="dt")
    with pytest.raises(Exception):
        write_table(incoming, t, format="orc", partition_by="dt")
    with pytest.raises(Exception):
        write_table(incoming, t, partition_by="note")
    assert sorted(r.id for r in spark.table(t).collect()) == [1, 2]


def test_ignore_mode_creates_an_absent_table(spark):
    t = target_table(spark, None, "fx.ignore_new")
    write_table(_base(spark), t, mode="IGNORE", partition_by="dt")
    assert sorted(r.id for r in spark.table(t).collect()) == [1, 2]
    with pytest.raises(ValueError):
        write_table(_base(spark), t, mode="upsert")
