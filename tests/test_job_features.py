"""Table functions, recursive queries and tables stored by key, as SQL jobs and builds use them."""

import random
from datetime import datetime

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from warehouse_etl.functions import shipped_tables
from warehouse_etl.functions.registry import register_table_functions
from warehouse_etl.operators.jobs import run_job
from warehouse_etl.operators.tables import store_by_key
from warehouse_etl.plans import expected_sql, run_trees, udf_jobs, warehouse_builds


def test_a_job_calls_a_table_function_for_each_row(spark):
    trace = "\n".join([
        "java.lang.IllegalStateException: at work (not a frame) here",
        "\tat com.shop.Load.run(Load.java:12)\r",
        "  at main(Native Method)  ",
        "at é.<init>(a:b:123456789)",
        "at x.y(Z.java:1234567890)",
        "at (Nothing.java:1)",
        "at a.b(c) tail",
    ])
    assert register_table_functions(spark, shipped_tables) == ["stack_frames"]
    spark.createDataFrame([(1, trace), (2, "no frames"), (3, None), (4, "")], "id long, text string").createOrReplaceTempView("traces")
    rows = run_job(spark, "SELECT id, f.* FROM traces, LATERAL stack_frames(text) f ORDER BY frame_no").results[-1].collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, "com.shop.Load", "run", "Load.java", 12),
        (1, 2, None, "main", "Native Method", None),
        (1, 3, "é", "<init>", "a:b", 123456789),
        (1, 4, "x", "y", "Z.java:1234567890", None),
    ]
    with pytest.raises(KeyError):
        register_table_functions(spark, shipped_tables, ["unknown"])
    found = udf_jobs.error_stack_frames(spark, data_dir())
    assert found.columns == ["log_id", "run_id", "frame_no", "class_name", "method", "source_file", "source_line"]
    assert found.count() == found.select("log_id", "frame_no").distinct().count() > 0


def test_run_trees(spark):
    rng = random.Random(5)
    runs = [(i, rng.choice([None, 999, *range(i)]) if i else None, rng.choice(["end", "error", "open"]), rng.choice([None, i]), None) for i in range(60)]
    runs += [(100 + i, 100 + (i + 1) % 3, "end", 1, datetime(2024, 1, 1 + i)) for i in range(3)]  # a loop
    runs += [(110, 101, "error", None, None), (120, 120, "open", None, None)]
    runs += [(200 + i, 199 + i if i else None, "end", 1, None) for i in range(130)]  # deeper than Spark's usual limit
    parent = {r[0]: r[1] for r in runs}
    trees = {k: [] for k in parent}
    for r in runs:
        top, passed = r[0], set()
        while top in parent and top not in passed:
            trees[top].append(r)
            passed.add(top)
            top = parent[top]
    total = lambda values: sum(values) if values else None
    expected = {
        (k, len(t), sum(r[2] == "error" for r in t), sum(r[2] == "open" for r in t), total([r[3] for r in t if r[3] is not None]),
         max((r[4] for r in t if r[4]), default=None))
        for k, t in trees.items()
    }
    schema = "run_id long, parent_run_id long, outcome string, lines_written long, end_ts timestamp_ntz"
    spark.sql("CREATE DATABASE IF NOT EXISTS trees")
    found = run_trees.tree_totals(spark.createDataFrame(runs, schema), "trees.totals").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(runs)
    assert spark.conf.get("spark.sql.cteRecursionLevelLimit") == "100"


def test_tables_stored_by_key_join_without_a_shuffle(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS stored")
    left = store_by_key(spark.range(1000).withColumnRenamed("id", "k"), "stored.facts", key="k", buckets=4)
    right = store_by_key(spark.range(0, 2000, 2).withColumnRenamed("id", "j"), "stored.others", key="j", buckets=4)
    joined = spark.table(left).hint("merge").join(spark.table(right), spark.table(left).k == spark.table(right).j)
    assert joined.count() == 500
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_fulfilment(spark, folder):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = warehouse_builds.order_fulfilment_fact(spark, data_dir(folder))
        assert "Exchange" not in facts._jdf.queryExecution().executedPlan().toString()
        assert_same(facts, data_dir(folder), expected_sql.statement("order_fulfilment_fact"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
