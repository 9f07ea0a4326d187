"""SQL job cutting, variable binding and running."""

import pytest

from warehouse_etl.operators.jobs import (
    JobFailed,
    leading_keyword,
    render,
    run_job,
    split_statements,
)


def test_split_respects_quotes_comments_and_drops_empties():
    script = "SELECT 'a;b', \"c;d\", `e;f` -- x; y\n;; /* a; b */ ;SELECT 2\r\n;  ;SELECT 'it\\'s;' /*+ MERGE(c) */"
    got = split_statements(script)
    assert got == [
        "SELECT 'a;b', \"c;d\", `e;f` -- x; y",
        "SELECT 2",
        "SELECT 'it\\'s;' /*+ MERGE(c) */",
    ]


def test_unclosed_quote_and_comment_run_to_end():
    assert split_statements("SELECT 'a;b") == ["SELECT 'a;b"]
    assert split_statements("SELECT 1 /* ; ") == ["SELECT 1 /* ;"]
    assert split_statements("-- only ; comment") == []
    assert split_statements("") == []


def test_leading_keyword():
    assert leading_keyword("/* c */ -- d\n  select 1") == "SELECT"
    assert leading_keyword("(SELECT 1)") == "("
    assert leading_keyword("with t as (select 1) select * from t") == "WITH"


def test_render_is_one_pass_and_case_sensitive():
    assert render("SELECT '$a$', $b$, $Dt$, $", {"a": "$b$", "b": "x", "dt": "d"}) == "SELECT '$b$', x, $Dt$, $"
    assert render("SELECT $n$ + 1", {"n": 2}) == "SELECT 2 + 1"
    assert render("SELECT $x$", {"x": None}) == "SELECT $x$"


def test_run_job_results_status_and_fail_fast(spark):
    res = run_job(spark, "SELECT 1 AS a;; SELECT '$day$' AS d; WITH t AS (SELECT 1 AS x) SELECT * FROM t", {"day": "d1"})
    assert res.status == 0
    assert [r.collect()[0][0] for r in res.results] == [1, "d1", 1]
    empty = run_job(spark, "-- nothing here\n")
    assert empty.status == 0 and empty.results == []
    spark.sql("CREATE DATABASE IF NOT EXISTS jobtest")
    spark.sql("DROP TABLE IF EXISTS jobtest.t1")
    script = "CREATE TABLE jobtest.t1 (a INT) USING parquet; INSERT INTO jobtest.t1 VALUES (1); SELECT * FROM jobtest.missing; INSERT INTO jobtest.t1 VALUES (2)"
    with pytest.raises(JobFailed):
        run_job(spark, script)
    assert [r.a for r in spark.table("jobtest.t1").collect()] == [1]
    spark.sql("DROP TABLE jobtest.t1")
    res = run_job(spark, script, check=False)
    assert res.status == 1 and res.failed_step == 3
    assert [r.a for r in spark.table("jobtest.t1").collect()] == [1]


def test_value_with_semicolon_is_not_a_new_statement(spark):
    with pytest.raises(JobFailed):
        run_job(spark, "SELECT $a$", {"a": "1; SELECT 2"})


def test_literal_with_control_byte_survives(spark):
    res = run_job(spark, "SELECT 'a\x01b' AS v")
    assert res.results[0].collect()[0].v == "a\x01b"


def test_hive_jobs_refuse_sessions_without_hive(spark):
    from warehouse_etl.plans import hive_jobs

    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        pytest.skip("session has Hive support")
    with pytest.raises(RuntimeError):
        hive_jobs.job_hive_tables(spark, "/nonexistent")
    with pytest.raises(RuntimeError):
        hive_jobs.hive_function_calls(spark, "/nonexistent")


RUN_COLUMNS = "exec_id bigint, statement_no int, statement string"
