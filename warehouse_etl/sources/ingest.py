"""Loaders: JSON Lines and delimited text files into catalog tables.

* ``ingest_json`` reads JSON Lines permissively. With a declared schema and ``strict=True`` every
  field must hold the declared JSON type (no numbers read from strings, no floats as integers, no
  integers beyond 64 bits); a line breaking that rule is kept whole in ``_corrupt_record``.
* ``ingest_text`` cuts lines at a separator into positional string columns ``_1`` … ``_n``. Nothing
  is trimmed, unquoted or typed; empty fields stay ``''``. A line of another width fails the load
  and nothing is written. ``ingest_text_files`` does the same per file for many files in one job.
* ``ingest`` dispatches on a source type as people type it (``json``, ``jsonfile``, ``text``,
  ``txt``, ``txtfile``, ``textfile`` in any case) and rejects all others.

Every loader checks the target name before reading anything. All work is JVM-side: text is split
with native expressions and JSON is parsed into Spark's variant type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from warehouse_etl.functions import json_values as J
from warehouse_etl.operators.tables import check_target, write_table
from warehouse_etl.session import bounded_broadcast, cut_lineage

# Source types each loader accepts (compared case-insensitively, white space kept).
JSON_TYPES = ("json", "jsonfile")
TEXT_TYPES = ("text", "txt", "txtfile", "textfile")
CORRUPT = "_corrupt_record"


class LoadFailed(RuntimeError):
    pass


def loader_for(source_type: Column) -> Column:
    """Loader name ('json' or 'text') for a source type column, NULL when none reads it."""
    t = F.lower(source_type)
    return F.when(t.isin(*JSON_TYPES), "json").when(t.isin(*TEXT_TYPES), "text")


def path_kind(path: Column) -> Column:
    """How a source path is written: 'file_uri', 'other_uri' or 'bare'."""
    return (
        F.when(path.isNull(), F.lit(None).cast("string"))
        .when(path.startswith("file:///"), "file_uri")
        .when(path.contains("://"), "other_uri")
        .otherwise("bare")
    )


# ---------------------------------------------------------------- JSON


def _typed(v: Column, dtype: DataType) -> tuple[Column, Column]:
    """(value, ok) for a variant field under a declared type; absent and JSON null are ok."""
    t = J.json_type(v)
    missing = v.isNull() | (t == "null")
    if isinstance(dtype, (LongType, IntegerType)):
        ok = J.is_long(v)
        value = J.as_long(v).cast(dtype)
        if isinstance(dtype, IntegerType):
            ok = ok & value.isNotNull()
    elif isinstance(dtype, StringType):
        ok, value = t == "string", J.as_string(v)
    elif isinstance(dtype, BooleanType):
        ok, value = t == "boolean", J.as_boolean(v)
    elif isinstance(dtype, DoubleType):
        ok, value = t.isin("integer", "float"), J.as_double(v)
    elif isinstance(dtype, ArrayType):
        elements = J.as_array(v)
        ok = elements.isNotNull() & F.forall(
            elements, lambda e: _typed(e, dtype.elementType)[1]
        )
        value = F.transform(elements, lambda e: _typed(e, dtype.elementType)[0])
    else:
        value = F.try_variant_get(v, "$", dtype.simpleString())
        ok = value.isNotNull()
    return F.when(ok & ~missing, value), missing | ok


def typed_json(lines: DataFrame, schema: StructType, *, line_col: str = "value") -> DataFrame:
    """Parse non-blank JSON lines under ``schema`` with strict JSON types.

    Returns the declared columns plus ``_corrupt_record``: NULL for good lines, the exact line
    (other columns NULL) for lines that are not objects or break a declared type. Extra columns
    of ``lines`` are kept in front.
    """
    spark = lines.sparkSession
    text = F.col(line_col)
    keep = [c for c in lines.columns if c != line_col]
    with J.last_key_wins(spark):
        parsed = lines.where(F.regexp_replace(text, r"^\s+|\s+$", "") != "").select(*keep, text.alias("__line"), J.parse_strict(text).alias("__v"))
        v = F.col("__v")
        is_object = v.isNotNull() & J.starts_object(F.col("__line"))
        values, oks = [], []
        for f in schema.fields:
            value, ok = _typed(J.field(v, f.name), f.dataType)
            values.append((f.name, value))
            oks.append(ok)
        good = F.coalesce(is_object, F.lit(False))
        for ok in oks:
            good = good & F.coalesce(ok, F.lit(False))
        out = parsed.select(
            *keep,
            *[F.when(good, value).cast(schema[name].dataType).alias(name) for name, value in values],
            F.when(~good, F.col("__line")).alias(CORRUPT),
        )
    return out


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None, *, strict: bool = False) -> DataFrame:
    """Read JSON Lines from ``path``. ``strict`` needs a schema and enforces JSON types."""
    if strict:
        if schema is None:
            raise ValueError("strict JSON typing needs a declared schema")
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        lines = spark.read.option("lineSep", "\n").text(path)
        return typed_json(lines, schema)
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if not df.columns:
        raise LoadFailed(f"no JSON fields found under {path}; give a schema to load empty input")
    return df


def ingest_json(
    spark: SparkSession,
    path: str,
    table: str,
    *,
    schema: StructType | str | None = None,
    strict: bool = False,
    mode: str = "append",
    format: str = "parquet",
    partition_by=None,
    rebalance: bool = False,
) -> str:
    """Load JSON Lines at ``path`` into catalog table ``table`` (``db.table``)."""
    check_target(table)
    df = read_json_lines(spark, path, schema, strict=strict)
    cols = [c for c in df.columns]
    if partition_by:
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        df = df.select(*[c for c in cols if c not in parts], *parts)
    return write_table(df, table, mode=mode, format=format, partition_by=partition_by, rebalance=rebalance)


# ---------------------------------------------------------------- text


def text_fields(value: Column, sep: str = "\t") -> Column:
    """Fields of a line cut at every ``sep``; a carriage return ending the line is dropped."""
    line = F.regexp_replace(value, r"\r\z", "")
    return F.split(line, re.escape(sep), -1)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def ingest_text(
    spark: SparkSession,
    path: str,
    table: str,
    *,
    sep: str = "\t",
    width: int | None = None,
    mode: str = "append",
    format: str = "parquet",
    partition_by=None,
    rebalance: bool = False,
) -> str:
    """Load delimited text at ``path`` into ``table`` as string columns ``_1`` … ``_width``.

    Without ``width`` the first line decides it. Any line of another width fails the whole load
    (the write job aborts, so the table is left as it was).
    """
    check_target(table)
    lines = _read_lines(spark, path)
    fields = text_fields(F.col("value"), sep)
    if width is None:
        first = lines.select(F.size(fields).alias("n")).first()
        if first is None:
            raise LoadFailed(f"no lines under {path}")
        width = first["n"]
    checked = F.when(
        F.size(fields) == width, fields
    ).otherwise(F.raise_error(F.concat(F.lit(f"line width differs from {width}: "), F.col("value"))))
    df = lines.select(checked.alias("f")).select(*[F.col("f")[i].alias(f"_{i + 1}") for i in range(width)])
    try:
        return write_table(df, table, mode=mode, format=format, partition_by=partition_by, rebalance=rebalance)
    except Exception as exc:
        if "line width differs" in str(exc):
            raise LoadFailed(f"{path}: a line has another width than {width}") from exc
        raise


def ingest_text_files(
    spark: SparkSession,
    path: str,
    table: str,
    *,
    width: int,
    sep: str = "\t",
    format: str = "parquet",
) -> DataFrame:
    """Append every file under ``path`` whose lines all have ``width`` fields; report the others.

    Equivalent to one ``ingest_text`` call per file, but done as one distributed job: files are
    judged by a grouped count, and only whole good files are written. Returns the failed files
    with a reason.
    """
    check_target(table)
    lines = _read_lines(spark, path).select(
        F.col("_metadata.file_path").alias("file"), text_fields(F.col("value"), sep).alias("f")
    )
    judged = cut_lineage(
        lines.groupBy("file").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.size("f") != width, 1)).alias("bad_lines"),
        )
    )
    good = judged.where(F.col("bad_lines") == 0).select("file")
    rows = lines.join(bounded_broadcast(good), "file", "left_semi").select(
        *[F.col("f")[i].alias(f"_{i + 1}") for i in range(width)]
    )
    write_table(rows, table, mode="append", format=format)
    failed = judged.where(F.col("bad_lines") > 0).select(
        "file",
        F.concat(F.col("bad_lines").cast("string"), F.lit(f" lines without {width} fields")).alias("reason"),
    )
    return failed


# ---------------------------------------------------------------- dispatch


def ingest(spark: SparkSession, path: str, table: str, *, kind: str = "textfile", **options) -> str:
    """Load ``path`` with the loader its source type names; unknown types are rejected."""
    key = (kind or "").lower()
    if key in JSON_TYPES:
        return ingest_json(spark, path, table, **options)
    if key in TEXT_TYPES:
        return ingest_text(spark, path, table, **options)
    raise ValueError(f"no loader reads source type {kind!r}")
