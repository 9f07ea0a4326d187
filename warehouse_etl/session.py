"""Session-level helpers: shared scratch space, target tables and size-checked broadcasts.

Jobs in this library never pick a machine-local folder. Stream checkpoints, staged files and
lineage cuts live under the cluster's checkpoint folder (``spark.checkpoint.dir``), which on a
real cluster is a shared file system. Only when a session has no such folder (a laptop or a
test) is one chosen under the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUN_ID = uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when the session has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # sessions without a local SparkContext (remote clients) use the setting
    if sc is None:
        if not configured:
            configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
            spark.conf.set("spark.checkpoint.dir", configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, one per call."""
    return f"{checkpoint_root(spark)}/{name}-{_RUN_ID}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so iterative jobs keep short plans."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create database ``name`` if absent, where the metastore keeps its databases.

    An in-memory catalog forgets its tables when the process ends but leaves their files, which
    would block the same names next time; there the database gets a new folder in the warehouse.
    """
    if spark.catalog.databaseExists(name):
        return name
    folder = ""
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        folder = f" LOCATION '{warehouse}/{name}-{_RUN_ID}-{uuid.uuid4().hex[:8]}.db'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{folder}")
    return name


def target_database(spark: SparkSession, db: str | None, default: str) -> str:
    """The database a job writes to: ``db`` as it stands, or else a new one, named ``default`` if that is free."""
    if db is None:
        db = f"{default}_{uuid.uuid4().hex[:8]}" if spark.catalog.databaseExists(default) else default
    return ensure_database(spark, db)


def target_table(spark: SparkSession, table: str | None, default: str) -> str:
    """The table a job writes to: ``table`` as it stands, or else a new one, named ``default`` if that is free.

    A job called without a table thus never changes one that is already there; a job called with
    one appends to it, overwrites it or merges into it, whoever made it.
    """
    if table is None:
        table = f"{default}_{uuid.uuid4().hex[:8]}" if spark.catalog.tableExists(default) else default
    ensure_database(spark, table.partition(".")[0])
    return table


def data_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s values: 8 per fixed-width value, UTF-8 length of strings and binaries,
    16 per element of other nested values; computed by one aggregation."""
    parts = [F.lit(0)]
    for f in df.schema.fields:
        t = f.dataType.typeName()
        c = F.col(f"`{f.name}`")
        if t in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif t in ("array", "map"):
            parts.append(F.coalesce(F.size(c), F.lit(0)) * 16)
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    row = df.agg(F.sum(total.cast("long")).alias("b")).first()
    return int(row["b"] or 0)


def bounded_broadcast(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Broadcast ``df`` only after measuring it; larger inputs join by shuffle instead.

    Dimension tables such as the job configuration are small, but their size is still checked
    because a broadcast that grows with the data would take down every executor.
    """
    return F.broadcast(df) if data_bytes(df) <= max_bytes else df


MB = 1 << 20


def scale_settings(input_bytes: int, task_slots: int, *, shuffle_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """SQL settings sized for reading ``input_bytes`` on a cluster with ``task_slots`` cores.

    * Shuffle partitions start at about one per ``shuffle_partition_bytes`` of input (at least two
      waves of tasks, at most 100,000); adaptive execution then coalesces small ones and splits
      skewed ones, so a key holding a third of the rows is cut into advisory-sized pieces.
    * Scans split files into 256 MB partitions; broadcasts stay below 64 MB, measured at run time.
    * Streaming state (seen message ids, running aggregates) lives in RocksDB on local disk rather
      than on the JVM heap.
    """
    wanted = -(-input_bytes // shuffle_partition_bytes)
    partitions = max(2 * task_slots, min(wanted, 100_000))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
