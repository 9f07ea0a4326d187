"""Exact duplicate texts by distributed radix partitioning, most significant bytes first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.llm.tables import read_table, stored

WHITE_SPACE = " \t\n\x0b\f\r"
FIRST_BYTES = 64
GROWTH = 4


def exact_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                 ignored: str = WHITE_SPACE, first_bytes: int = FIRST_BYTES) -> DataFrame:
    """Find texts that are equal once the ``ignored`` characters are deleted.

    Texts are split into groups by their first bytes, each group by the bytes that follow, and so
    on. A group that is down to one text, or whose texts have all ended, is settled and leaves;
    only the others carry their remaining bytes to the next level. Bytes are compared as they are,
    so no digest can mistake two texts. Levels widen by ``GROWTH``: a text of n bytes takes about
    log n of them. A group holding a large share of all rows is counted map-side, and the join
    that relabels its members has one row on the other side, so it can be split.

    Of equal texts the one with the most characters stays, then the one with the smallest id; of
    rows equal in both, one stays. A null text counts as empty; a null id sorts last.
    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    plain = F.translate(text, ignored, "")
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.char_length(text).alias("characters"),
        F.sha2(plain, 256).alias("text_sha256"), F.encode(plain, "UTF-8").alias("rest"),
    ).withColumn("head", F.substring("rest", 1, first_bytes))
    heads = rows.groupBy("head").agg(F.count("*").alias("n"))
    level = stored(
        rows.join(heads, "head").select(
            "doc_id", "characters", "text_sha256", F.monotonically_increasing_id().alias("row"),
            F.when(F.col("n") > 1, F.col("head")).alias("branch"),
            F.when(F.col("n") > 1, F.expr(f"substring(rest, {first_bytes + 1})")).alias("rest"),
        ),
        "radix-level",
    )
    # A settled row has no branch left to split; ``class`` names its set of equal texts.
    settled = [level.where("branch IS NULL").withColumn("class", F.col("row"))]
    width = first_bytes * GROWTH
    while not (remaining := level.where("branch IS NOT NULL")).isEmpty():
        remaining = remaining.drop("class").withColumn("head", F.substring("rest", 1, width))
        groups = remaining.groupBy("branch", "head").agg(F.count("*").alias("n"), F.min("row").alias("class"))
        ended = (F.col("n") == 1) | (F.octet_length("head") < width)
        level = stored(
            remaining.join(groups, ["branch", "head"]).select(
                "doc_id", "characters", "text_sha256", "row", "class",
                F.when(~ended, F.encode(F.col("class").cast("string"), "UTF-8")).alias("branch"),
                F.when(~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
            ),
            "radix-level",
        )
        settled.append(level.where("branch IS NULL"))
        width *= GROWTH

    columns = ["doc_id", "characters", "text_sha256", "row", "class"]
    classes = reduce(DataFrame.unionByName, [s.select(*columns) for s in settled])
    order = F.struct(-F.col("characters"), F.col("doc_id").isNull(), "doc_id", "row")
    best = classes.groupBy("class").agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
    return classes.join(best, "class").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of equal texts among all ``documents``, with the row of each that stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))
