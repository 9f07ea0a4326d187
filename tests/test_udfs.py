"""Registering and calling the shipped functions."""

import types

import pytest

from warehouse_etl.functions import shipped
from warehouse_etl.functions.registry import add_columns, module_functions, register_functions


def test_add_by_type(spark):
    register_functions(spark, shipped, "add")
    spark.udf.register("add_long", shipped.add, "bigint")
    row = spark.sql(
        "SELECT add(1L, 2L) a, add(1.0D, 0.5D) b, add('1', '2') c, add(array(1), array(2)) d, add(1L, CAST(NULL AS BIGINT)) e, add_long(1L, 2L) f"
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f) == ("3", "1.5", "12", "[1, 2]", None, 3)


def test_only_own_public_functions_and_unknown_names(spark):
    mod = types.ModuleType("made_up_udfs")
    exec("from math import floor\n\ndef one(a):\n    return a\n\ndef two(a, b):\n    return a\n\ndef _hidden(a):\n    return a\n", mod.__dict__)
    assert sorted(module_functions(mod)) == ["one", "two"]
    assert sorted(register_functions(spark, mod)) == ["one", "two"]
    with pytest.raises(KeyError):
        register_functions(spark, mod, "missing")


def test_native_add_columns(spark):
    df = spark.createDataFrame([(1, 2, "a", "b"), (None, 2, None, "b")], "x bigint, y bigint, s string, t string")
    out = add_columns(add_columns(df, "x", "y", "xy"), "s", "t", "st").collect()
    assert [(r.xy, r.st) for r in out] == [(3, "ab"), (None, None)]
