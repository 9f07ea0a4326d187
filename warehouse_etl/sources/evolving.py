"""JSON Lines loads whose table follows the data: new fields become columns, numbers and text widen.

The fields of each load are inferred, nested ones included, and merged into the table's. Stored
rows are never rewritten: the table is kept as ORC, which Spark reads under wider types than a file
was written with. A load fills one partition and replaces it when run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, DoubleType, LongType, StringType, StructField, StructType

from warehouse_etl.operators.tables import check_target, overwrite_partitions
from warehouse_etl.session import ensure_database
from warehouse_etl.sources.ingest import CORRUPT


def merged_type(old: DataType, new: DataType) -> DataType:
    """The type that holds values of both; objects keep all fields of both.

    Whole numbers and fractions make doubles, whole numbers beyond 64 bits decimals, and any other
    two simple types text. An ``old`` object or array stays what it is against a simple type, since
    its stored values cannot be read as text.
    """
    if isinstance(old, StructType) and isinstance(new, StructType):
        fields = {f.name: f.dataType for f in old}
        for f in new:
            fields[f.name] = merged_type(fields[f.name], f.dataType) if f.name in fields else f.dataType
        return StructType([StructField(name, dtype) for name, dtype in fields.items()])
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(merged_type(old.elementType, new.elementType))
    if old == new or isinstance(old, (StructType, ArrayType)):
        return old
    numbers = (LongType, DecimalType, DoubleType)
    if isinstance(old, numbers) and isinstance(new, numbers):
        if isinstance(old, DoubleType) or isinstance(new, DoubleType):
            return DoubleType()
        return DecimalType(max(t.precision for t in (old, new) if isinstance(t, DecimalType)), 0)
    return StringType()


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)


def _create(spark: SparkSession, table: str, schema: StructType, partition: str, location: str) -> None:
    spark.sql(f"CREATE TABLE {table} ({_columns(schema)}, `{partition}` STRING) USING orc PARTITIONED BY (`{partition}`) LOCATION '{location}'")


def _widen(spark: SparkSession, table: str, old: StructType, new: StructType, partition: str) -> None:
    """Give ``table`` the columns ``new``. Its files stay; the catalog entry changes or is replaced."""
    if new.fields[: len(old)] == old.fields:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns(StructType(new.fields[len(old) :]))})")
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} must be an external table for its column types to change")
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    following = f"{table}__next"
    spark.sql(f"DROP TABLE IF EXISTS {following}")
    _create(spark, following, new, partition, details["data_type"])
    spark.sql(f"ALTER TABLE {following} RECOVER PARTITIONS")
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {following} RENAME TO {table}")


def ingest_evolving_json(spark: SparkSession, path: str, table: str, part: str, *, location: str, partition_by: str = "load_day") -> DataFrame:
    """Load the JSON Lines under ``path`` as partition ``part`` of ``table`` and return the table.

    The table is made at ``location`` by the first load. Later loads add the fields it lacks as
    columns, null in older rows, and widen types as ``merged_type`` says; numbers in a column that
    became text read as text. Loading a part again replaces it. Lines that are not JSON objects, or do
    not fit an object column, are kept in ``_corrupt_record``, with those fields that do fit.
    Blank lines count for nothing, and a path without any other lines changes nothing.

    A stopped load leaves the rows as they were and can be run again. Fields whose names differ only
    by case are refused unless the session is case-sensitive; so is a field named ``partition_by``.
    """
    check_target(table)
    ensure_database(spark, table.partition(".")[0])
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(f"{table}__next"):
        spark.sql(f"ALTER TABLE {table}__next RENAME TO {table}")  # an earlier load stopped between the two

    found = spark.read.option("columnNameOfCorruptRecord", CORRUPT).option("dropFieldIfAllNull", True).json(path).schema
    if not found.fields:
        return spark.table(table) if spark.catalog.tableExists(table) else spark.createDataFrame([], f"{CORRUPT} string, `{partition_by}` string")
    if partition_by in found.names:
        raise ValueError(f"the lines have a field {partition_by!r} of their own; name the partition column otherwise")
    found = StructType([f for f in found if f.name != CORRUPT] + [StructField(CORRUPT, StringType())])
    if spark.catalog.tableExists(table):
        old = StructType([f for f in spark.table(table).schema if f.name != partition_by])
        schema = merged_type(old, found)
        if schema != old:
            _widen(spark, table, old, schema, partition_by)
    else:
        schema = found
        _create(spark, table, schema, partition_by, location)

    if schema.names == [CORRUPT]:
        rows = spark.read.text(path).where(F.trim("value") != "").select(F.col("value").alias(CORRUPT))
    else:
        rows = spark.read.schema(schema).option("columnNameOfCorruptRecord", CORRUPT).json(path)
    overwrite_partitions(spark, rows.withColumn(partition_by, F.lit(part)), table)
    return spark.table(table)
