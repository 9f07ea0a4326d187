"""Benchmark passages inside training texts, found by spaced seeds; SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.llm.tables import read_table, stored
from warehouse_etl.session import bounded_broadcast

#: Which words of a short run are hashed (1) and which may differ (0).
SEEDS = ("111011", "1101101", "10110011")
MIN_SIMILARITY = 0.8
#: Parts of an item count from this many words on; the seeds miss no part of that length.
MIN_WORDS = 13
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.lit(WORD), F.lit(0))


def _seed_hashes(rows: DataFrame, key: str, seeds: tuple[str, ...]) -> DataFrame:
    """``(key, at, seed, code)`` for every place of ``rows(key, words)`` where a seed fits."""
    rows = rows.where(F.size("words") >= min(map(len, seeds)))
    places = rows.select(key, "words", F.explode(F.expr(f"sequence(0, size(words) - {min(map(len, seeds))})")).alias("at"))
    codes = [
        F.when(
            F.col("at") + len(seed) <= F.size("words"),
            F.xxhash64(*[F.get("words", F.col("at") + k) for k, used in enumerate(seed) if used == "1"]),
        )
        for seed in seeds
    ]
    return places.select(key, "at", F.posexplode(F.array(*codes)).alias("seed", "code")).where("code IS NOT NULL")


def _stretches(min_words: int, min_similarity: float) -> Column:
    """What agrees of an item ``wanted`` whose words at the places ``same`` equal the text's.

    That is the whole item if enough of it agrees. Otherwise each place that no earlier stretch
    holds starts one, which goes as far as enough of its words agree.
    """
    length = "same[b] - same[a] + 1"
    last = f"array_max(filter(sequence(a, size(same) - 1), b -> {length} >= {min_words} AND (b - a + 1) / ({length}) >= {min_similarity}))"
    parts = f"""aggregate(sequence(0, size(same) - 1), CAST(array() AS array<struct<a: int, b: int>>), (found, a) -> if(
        a <= coalesce(get(found, size(found) - 1).b, -1), found,
        concat(found, filter(array(named_struct('a', a, 'b', {last})), part -> part.b IS NOT NULL))))"""
    return F.expr(f"""if(size(same) / size(wanted) >= {min_similarity},
        array(named_struct('item_word', 0, 'n_matched', size(same), 'n_words', size(wanted))),
        transform({parts}, part -> named_struct(
            'item_word', same[part.a], 'n_matched', part.b - part.a + 1, 'n_words', same[part.b] - same[part.a] + 1)))""")


def _unbroken_run(n_words: int, min_similarity: float) -> int:
    """How many words in a row always agree when ``min_similarity`` of ``n_words`` do."""
    agree = next(n for n in range(1, n_words + 1) if n / n_words >= min_similarity)
    return -(-agree // (n_words - agree + 1))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", seeds: tuple[str, ...] = SEEDS,
                      min_similarity: float = MIN_SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """Find benchmark items, or parts of them, that stand in a text with some of their words replaced.

    Texts and items are lower-cased and cut into runs of ASCII letters, digits and characters beyond ASCII. Each seed hashes a few
    of the words around a place and ignores the others, so one replaced word does not hide a match.
    Where a text and an item share a hash, the item is laid over the text at that place and compared
    word by word. The whole item is reported if at least ``min_similarity`` of its words agree, else
    every stretch of at least ``min_words`` words of which as many agree. Words added or left out
    shift the rest of an item, which is then an overlap of its own.

    Returns one row per overlap: ``doc_id, item_id, first_word, n_matched, n_words, similarity,
    item_word, item_share``. The overlap starts at ``first_word`` of the text (below 0 if the text
    starts inside a whole item) and ``item_word`` of the item; ``item_share`` is the share of the
    item's words that agree in it. Items under ``min_words`` words, where the seeds could miss a match,
    are looked up by runs of words instead. Null and empty items match nothing.
    Rows that repeat an id are reported once, under that id.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), _words(text_column).alias("words"))
    items = stored(
        benchmark.select(F.col(item_column).cast("long").alias("item_id"), _words(item_text_column).alias("words"))
        .where(F.size("words") > 0).distinct().withColumn("item", F.monotonically_increasing_id()),
        "benchmark-items",
    )
    index = _seed_hashes(items, "item", seeds)
    short = [r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n") < min_words).distinct().collect()]
    runs = {n: _unbroken_run(n, min_similarity) for n in short}
    for run in sorted(set(runs.values())):
        those = items.where(F.size("words").isin([n for n in short if runs[n] == run]))
        index = index.union(_seed_hashes(those, "item", ("1" * run,)).withColumn("seed", F.lit(len(seeds))))
        seeds = (*seeds, "1" * run)
    index = index.withColumnRenamed("at", "item_at")
    hits = stored(
        _seed_hashes(texts, "doc_id", seeds).join(bounded_broadcast(index), ["seed", "code"])
        .select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct(),
        "seed-hits",
    )
    places = hits.join(bounded_broadcast(items.withColumnRenamed("words", "wanted")), "item").withColumnRenamed("doc_id", "hit_id")
    laid = texts.join(bounded_broadcast(places), F.col("doc_id").eqNullSafe(F.col("hit_id")))
    same = F.expr("filter(sequence(0, size(wanted) - 1), i -> get(words, shift + i) = wanted[i])")
    compared = laid.select("doc_id", "item_id", "shift", "wanted", same.alias("same"))
    # Fewer agreeing words than the shortest overlap needs: most places that share a hash by chance end here.
    likely = compared.where(F.size("same") >= F.greatest(F.lit(1), F.floor(min_similarity * F.least(F.size("wanted"), F.lit(min_words)))))
    found = likely.select("doc_id", "item_id", "shift", F.size("wanted").alias("n_item"), F.explode(_stretches(min_words, min_similarity)).alias("part"))
    count = lambda name: F.col(f"part.{name}").cast("long")
    return found.select(
        "doc_id", "item_id", (F.col("shift") + F.col("part.item_word")).alias("first_word"), count("n_matched").alias("n_matched"),
        count("n_words").alias("n_words"), (count("n_matched") / count("n_words")).alias("similarity"),
        F.col("part.item_word").alias("item_word"), (count("n_matched") / F.col("n_item")).alias("item_share"),
    ).distinct()


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all ``documents``."""
    return benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
