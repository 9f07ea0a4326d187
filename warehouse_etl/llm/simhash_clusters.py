"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.llm.components import connected_components
from warehouse_etl.llm.tables import read_table, stored
from warehouse_etl.llm.text_batches import split_words, text_slices

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Buckets with more fingerprints than this are linked through shared neighbours, not by pairs.
PAIRED_BUCKET = 512
_COUNTED_AT_ONCE = 1 << 18


def text_fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text as an unsigned 64-bit integer.

    ASCII letters are lower-cased and words cut at ASCII white space. Every run of
    ``shingle_words`` words counts, repeats included; a shorter text is one shingle and a text
    without words has fingerprint 0. A bit is set if more than half of the shingle hashes have it.
    """
    words, offsets = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    per_text = np.diff(offsets)
    counts = np.maximum(np.minimum(per_text, 1), per_text - shingle_words + 1)
    starts = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(offsets[:-1] - starts[:-1], counts) + np.arange(starts[-1])
    last = np.minimum(first + shingle_words, np.repeat(offsets[1:], counts)) - 1

    joined = b" ".join(words.cast(pa.binary()).to_pylist())
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    ends = begins + lengths
    ones = np.zeros((len(per_text), BITS), np.int64)
    for low in range(0, len(first), _COUNTED_AT_ONCE):
        part = slice(low, low + _COUNTED_AT_ONCE)
        spans = zip(begins[first[part]].tolist(), ends[last[part]].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        owners = np.searchsorted(starts, np.arange(low, low + len(hashes)), side="right") - 1
        texts_here, cuts = np.unique(owners, return_index=True)
        ones[texts_here] += np.stack([rows.sum(axis=0) for rows in np.split(bits, cuts[1:])]).astype(np.int64)
    majority = (2 * ones > counts[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = text_fingerprints(part.column("text"), shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(max_bits: int = MAX_BITS) -> list[int]:
    """``2**(max_bits + 1) - 1`` bit masks; any ``max_bits`` bit positions are all outside one of them.

    Position ``i`` is given a non-zero vector over GF(2) of length ``max_bits + 1``; mask ``v``
    keeps the positions whose vector has an odd product with ``v``. At most ``max_bits`` vectors
    never span the space, so some ``v`` is orthogonal to all of them: that mask hides every
    differing bit and the pair shares its bucket.
    """
    tables = (1 << (max_bits + 1)) - 1
    return [
        sum(1 << i for i in range(BITS) if ((i % tables + 1) & v).bit_count() % 2) for v in range(1, tables + 1)
    ]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` of each other into components.

    ``distinct`` has one row per ``fingerprint``. Members of a bucket are compared with each other
    while the bucket is small. In a larger one, every member names the values reached by flipping
    up to half of ``max_bits`` (rounded up) of the hidden bits; members that meet at a value which
    one of them reaches with the smaller half are within ``max_bits`` of that one, and get a link
    to it. That finds the same components with work in proportion to the bucket.
    """
    spark = distinct.sparkSession
    masks = covering_masks(max_bits)
    rows = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m)).cast("long")) for m in masks])).alias("mask", "bucket"),
    )
    sizes = rows.groupBy("mask", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(rows.join(sizes, ["mask", "bucket"]), "simhash-buckets")

    few = members.where(F.col("members") <= paired_bucket)
    a, b = few.select("mask", "bucket", F.col("fingerprint").alias("a")), few.select("mask", "bucket", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = a.join(b, ["mask", "bucket"]).where((F.col("a") < F.col("b")) & near).select("a", "b")

    many = members.where(F.col("members") > paired_bucket)
    if many.isEmpty():
        return pairs.distinct()
    return pairs.unionByName(_links_through_neighbours(spark, many, masks, max_bits)).distinct()


def _links_through_neighbours(spark: SparkSession, members: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Links of large buckets; a value is reached by a bounded number of members, whatever the bucket's size."""
    flips = spark.createDataFrame([(k, _signed(~m & ((1 << BITS) - 1))) for k, m in enumerate(masks)], "mask int, hidden long")
    one_more = F.expr("transform(filter(sequence(0, 63), i -> (shiftright(hidden, i) & 1) = 1), i -> shiftleft(1L, i))")
    reach = flips.select("mask", one_more.alias("single")).withColumn("flip", F.lit(0).cast("long")).withColumn("flipped", F.lit(0))
    levels = [reach]
    for _ in range((max_bits + 1) // 2):
        grown = levels[-1].withColumn("bit", F.explode("single")).where("bit_count(flip & bit) = 0")
        levels.append(grown.select("mask", "single", (F.col("flip").bitwiseOR(F.col("bit"))).alias("flip"), (F.col("flipped") + 1).alias("flipped")).distinct())
    table = levels[0]
    for level in levels[1:]:
        table = table.unionByName(level)
    table = table.select("mask", "flip", "flipped").distinct()
    reached = members.join(F.broadcast(table), "mask").select(
        "mask", "fingerprint", "flipped", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")
    )
    hubs = reached.where(F.col("flipped") <= max_bits // 2).groupBy("mask", "value").agg(F.min("fingerprint").alias("hub"))
    return reached.join(hubs, ["mask", "value"]).where("hub <> fingerprint").select(
        F.least("hub", "fingerprint").alias("a"), F.greatest("hub", "fingerprint").alias("b")
    )


def simhash_clusters(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable, the row's own included. Copies of a text share a
    fingerprint and are compared once. Null and empty texts have fingerprint 0 and link like any
    other; rows without an id belong to a component but never name it.
    """
    prints = stored(fingerprints(docs, id_column=id_column, text_column=text_column, shingle_words=shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return simhash_clusters(read_table(spark, data_dir, "documents"))
