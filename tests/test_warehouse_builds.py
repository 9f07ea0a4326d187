"""Warehouse builds against DuckDB and small hand-written rows."""

import pytest

from warehouse_etl.plans import warehouse_builds as builds

from .conftest import data_dir
from .oracle import assert_same


def test_key_audit_counts(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,), (9,), (8,)], "key bigint")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key bigint")
    assert tuple(builds.audit_key(child, parent).first()) == (7, 1, 3, 2)
    assert tuple(builds.audit_key(child.limit(0), parent).first()) == (0, 0, 0, 0)


def test_every_foreign_key_is_audited(spark):
    rows = builds.foreign_key_audit(spark, data_dir()).collect()
    assert [(r.child_key, r.parent_key) for r in rows] == builds.FOREIGN_KEYS


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sales_mart(spark, sf):
    assert_same(builds.sales_mart_build(spark, data_dir(sf)), data_dir(sf), builds.SALES_MONTHLY_SQL)


def test_sales_mart_runs_again_on_its_own_tables(spark):
    for _ in range(2):
        built = builds.sales_mart_build(spark, data_dir("sf0.001"), dwd="again_dwd", dws="again_dws")
    assert_same(built, data_dir("sf0.001"), builds.SALES_MONTHLY_SQL)


def test_user_totals(spark):
    assert_same(builds.user_totals_backfill(spark, data_dir("sf0.001")), data_dir("sf0.001"), builds.USER_TOTALS_SQL)
