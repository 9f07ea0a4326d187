"""Register a module's Python functions for use in SQL jobs.

Only the module's own public functions are registered (not imported names, not ``_private``
ones). Without a declared return type Spark returns the value as text; declaring a type gives
typed results. A Python UDF runs row by row in Python workers, so jobs
that only need ``a + b`` should prefer :func:`add_columns`, which stays in the JVM.
"""

from __future__ import annotations

import inspect
from collections.abc import Iterable, Mapping
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType
from pyspark.sql.udtf import UserDefinedTableFunction


def module_functions(module: ModuleType) -> dict[str, object]:
    return {
        name: fn
        for name, fn in vars(module).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__
    }


def register_functions(
    spark: SparkSession,
    module: ModuleType,
    names: Iterable[str] | str | None = None,
    return_types: Mapping[str, DataType | str] | None = None,
) -> list[str]:
    """Register functions of ``module`` under their Python names; an unknown name raises KeyError."""
    available = module_functions(module)
    if names is None or names == "ALL":
        chosen = list(available)
    else:
        chosen = [names] if isinstance(names, str) else list(names)
        for n in chosen:
            if n not in available:
                raise KeyError(n)
    return_types = return_types or {}
    for n in chosen:
        spark.udf.register(n, available[n], return_types.get(n, StringType()))
    return chosen


def register_table_functions(spark: SparkSession, module: ModuleType, names: Iterable[str] | None = None) -> list[str]:
    """Register the table functions of ``module`` (classes made with ``udtf``) under their names.

    SQL jobs then call them in ``FROM``, with ``LATERAL`` once for each row. An unknown name raises
    KeyError.
    """
    available = {name: f for name, f in vars(module).items() if isinstance(f, UserDefinedTableFunction)}
    chosen = list(available) if names is None else list(names)
    for name in chosen:
        spark.udtf.register(name, available[name])
    return chosen


def add_columns(df: DataFrame, left: str, right: str, output: str) -> DataFrame:
    """Native ``left + right``: numbers add, strings and arrays concatenate; NULL gives NULL."""
    lt = df.schema[left].dataType
    a, b = F.col(left), F.col(right)
    if isinstance(lt, NumericType):
        expr: Column = a + b
    elif isinstance(lt, (StringType, ArrayType)):
        expr = F.concat(a, b)
    else:
        raise TypeError(f"cannot add columns of type {lt.simpleString()}")
    return df.withColumn(output, expr)
