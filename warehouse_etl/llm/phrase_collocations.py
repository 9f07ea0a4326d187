"""Phrases whose words stand together more often than their parts would by chance, per language.

Phrases are mined from short to long, two lengths in each pass over the corpus. A phrase can only be
frequent if all shorter phrases in it are, so a pass sums up, by their digests, only phrases whose parts
were frequent in the passes before. What is frequent is kept as a bitmap of fixed size, and a last pass
counts every phrase found in it over the whole corpus. A phrase
that shares its bit with another is counted too and then fails the support, so the counts are exact
whatever the size.

Counts leave a shard already summed, one row for each phrase, so a phrase that fills a third of the
corpus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warehouse_etl.llm.tables import read_table, stored
from warehouse_etl.llm.text_batches import text_slices
from warehouse_etl.session import bounded_broadcast

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
#: Text bytes counted at once; larger shards send fewer counts of the same phrase but take more memory.
SHARD_BYTES = 8 << 20
#: Bits of the bitmap of candidates: 16 MB, whatever the size of the corpus.
CANDIDATE_BITS = 1 << 27
_BUCKET_BITS = 32768  # bits of one value of Spark's bitmap functions
_WORD, _BLANK, _MARK = range(3)
_KINDS = bytes(_MARK if byte in b".,;:!?\n\x0b\x0c\r" else _BLANK if byte in b" \t" else _WORD for byte in range(256))
_SALTS = 16
_PIECE_ROWS = 1 << 16
_SUM_ROWS = 1 << 20  # phrases that a task sums up before it sends them on
_LENGTHS = 2  # mined in one pass; more take fewer passes, but sum up more rare phrases


def _extended(digests: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Digests of phrases that go on with one more word, from the digests of both."""
    values = digests * np.uint64(0x9E3779B97F4A7C15) + words
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _digests(names: pa.Array) -> np.ndarray:
    parts = (names.slice(i, 1 << 16).cast(pa.binary()).to_pylist() for i in range(0, len(names), 1 << 16))
    return np.fromiter((xxhash.xxh3_64_intdigest(name) for part in parts for name in part), np.uint64, len(names))


def _found(bitmap: np.ndarray, digests: np.ndarray) -> np.ndarray:
    slots = digests % np.uint64(CANDIDATE_BITS)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _grouped(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their counts, and the number of each key's group."""
    if len(key) and key.max() < 4 * len(key):
        counts = np.bincount(key)
        distinct = np.flatnonzero(counts)
        number = np.zeros(len(counts), np.int32)
        number[distinct] = np.arange(len(distinct))
        return distinct, counts[distinct], number[key]
    order = np.argsort(key).astype(np.int32)
    ordered = key[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(key)])
    distinct, counts = ordered[begins], np.diff(np.concatenate([begins, [len(key)]]))
    del ordered
    group = np.empty(len(key), np.int32)
    group[order] = np.repeat(np.arange(len(begins), dtype=np.int32), counts)
    return distinct, counts, group


class _Shard:
    """Words of consecutive texts, ready for counting."""

    def __init__(self):
        self.words: list[pa.Array] = []
        self.langs: list[np.ndarray] = []
        self.lang_names: list[str] = []
        self.first: list[np.ndarray] = []
        self.bytes = 0

    def add(self, texts: pa.RecordBatch) -> None:
        # a line end after each text, so that no phrase runs on into the next one
        ended = pc.binary_join_element_wise(texts.column("text"), "", "\n")
        _, offsets, data = ended.buffers()
        offsets = np.frombuffer(offsets, np.int32)[: len(ended) + 1]
        data = data.slice(0, int(offsets[-1])).to_pybytes().lower()
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        edges = np.flatnonzero(np.diff(kinds == _WORD, prepend=False)).astype(np.int32)  # where words start and end, in turn
        starts = edges[::2]
        self.bytes += len(data)
        if not len(starts):
            return
        piece = np.cumsum(kinds == _MARK, dtype=np.int32)[starts]
        between = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
        self.words.append(between.filter(pa.array(np.arange(len(between)) % 2 == 0)).dictionary_encode())
        self.first.append(np.concatenate([[True], piece[1:] != piece[:-1]]))
        langs = texts.column("lang").dictionary_encode()
        self.lang_names += [name for name in langs.dictionary.to_pylist() if name not in self.lang_names]
        numbers = np.array([self.lang_names.index(name) for name in langs.dictionary.to_pylist()], np.int32)[langs.indices.to_numpy()]
        self.langs.append(np.repeat(numbers, np.diff(np.searchsorted(starts, offsets))))

    def close(self) -> None:
        """Number the words of all texts alike; no texts can be added afterwards."""
        one = pa.chunked_array(self.words, pa.dictionary(pa.int32(), pa.string())).unify_dictionaries()
        self.names = one.chunk(one.num_chunks - 1).dictionary if one.num_chunks else pa.array([], pa.string())
        self.word = np.concatenate([np.empty(0, np.int32), *(c.indices.to_numpy(zero_copy_only=False) for c in one.chunks)])
        self.lang = np.concatenate([np.empty(0, np.int32), *self.langs])
        self.begins = np.concatenate([*self.first, [True]])
        self.words, self.langs, self.first = [], [], []
        del one
        pa.default_memory_pool().release_unused()

    def places(self, bitmap: np.ndarray, known: int, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``max_words``: where phrases start, and their digests.

        Phrases of up to ``known`` words are left out unless the bitmap has them. A phrase is looked
        at only if both of its parts one word shorter were given out.
        """
        word_digests = _digests(self.names)
        digests, places = _digests(pa.array(self.lang_names, pa.string()))[self.lang], np.arange(len(self.word), dtype=np.int32)
        for length in range(1, max_words + 1):
            digests = _extended(digests, word_digests[self.word[places + (length - 1)]])
            if length <= known:
                good = _found(bitmap, digests)
                digests, places = digests[good], places[good]
            yield length, places, digests
            given = np.zeros(len(self.word) + 1, bool)
            given[places] = True
            good = given[places + 1] & ~self.begins[places + 1]
            digests, places = digests[good], places[good]

    def phrases(self, bitmap: np.ndarray, max_words: int) -> Iterator[tuple[int, pa.Array, pa.Array, np.ndarray]]:
        """Length, languages, phrases and counts of all phrases that the bitmap has.

        Phrases are told apart by the numbers of their first part and last word, never by digests.
        Length 0 stands for all words of a language.
        """
        lang, phrases, size = pa.array(self.lang_names, pa.string()), None, len(self.names)
        yield 0, lang, pa.array([""] * len(lang), pa.string()), np.bincount(self.lang, minlength=len(lang))
        number = self.lang.copy()  # of the phrase one word shorter that starts at each place
        for length, places, _ in self.places(bitmap, max_words, max_words):
            if not len(places):
                return
            distinct, counts, number[places] = _grouped(number[places].astype(np.int64) * size + self.word[places + (length - 1)])
            head, tail = np.divmod(distinct, size)
            head, tail = pa.array(head), self.names.take(pa.array(tail))
            lang, phrases = lang.take(head), tail if phrases is None else pc.binary_join_element_wise(phrases.take(head), tail, " ")
            yield length, lang, phrases, counts


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    shard = _Shard()
    for batch in batches:
        for texts in text_slices(batch):
            shard.add(texts)
            if shard.bytes >= SHARD_BYTES:
                shard.close()
                yield shard
                shard = _Shard()
    shard.close()
    yield shard


def _pieces(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, rows.num_rows, _PIECE_ROWS):
        yield rows.slice(start, _PIECE_ROWS)


def _add_frequent(bitmap: np.ndarray, texts: DataFrame, known: int, max_words: int, min_count: int) -> bool:
    """Add frequent phrases of up to ``max_words`` words to the bitmap, which has those of up to ``known``. Tells whether there are any."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            for length, _, digests in shard.places(bitmap, known, max_words):
                if length > known:
                    distinct, counts = np.unique(digests, return_counts=True)
                    yield from _pieces(pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)], ["digest", "count"]))

    summed = texts.mapInArrow(mine, "digest long, count long").groupBy("digest").agg(F.sum("count").alias("count"))
    slots = summed.where(F.col("count") >= min_count).select((F.col("digest").bitwiseAND(CANDIDATE_BITS - 1) + 1).alias("slot"))
    # dealt out by bucket first, so that each part of the bitmap is built once
    dealt = slots.withColumn("bucket", F.bitmap_bucket_number("slot")).repartition("bucket")
    parts = dealt.groupBy("bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    for row in parts:
        start = (row["bucket"] - 1) * _BUCKET_BITS // 8
        bitmap[start : start + _BUCKET_BITS // 8] |= np.frombuffer(row["bits"], np.uint8)
    return bool(parts)


def frequent_phrases(docs: DataFrame, *, text_column: str = "text", lang_column: str = "lang", min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS) -> DataFrame:
    """Exact counts of all phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    Returns ``lang, phrase, words, count``; a row with an empty phrase and ``words = 0`` holds the
    number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.coalesce(int(total // SHARD_BYTES) + 1)

    bitmap = np.zeros(CANDIDATE_BITS // 8, np.uint8)
    for known in range(0, max_words, _LENGTHS):
        if not _add_frequent(bitmap, texts, known, min(known + _LENGTHS, max_words), min_count):
            break

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = []
        for shard in _shards(batches):
            for length, langs, phrases, counts in shard.phrases(bitmap, max_words):
                lengths = pa.array(np.full(len(counts), length, np.int32))
                sums.append(pa.table([langs, phrases, lengths, pa.array(counts)], ["lang", "phrase", "words", "count"]))
            if sums:
                summed = pa.concat_tables(sums).group_by(["lang", "phrase", "words"], use_threads=False).aggregate([("count", "sum")])
                sums = [summed.rename_columns(["lang", "phrase", "words", "count"])]
                if summed.num_rows >= _SUM_ROWS:
                    yield from sums.pop().to_batches(_PIECE_ROWS)
        for summed in sums:
            yield from summed.to_batches(_PIECE_ROWS)

    # most tasks find most of the frequent phrases, so more tasks than the cluster can run would only send more sums
    wide = texts.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    counted = wide.mapInArrow(count, "lang string, phrase string, words int, count long")
    summed = counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return summed.where((F.col("words") == 0) | (F.col("count") >= min_count))


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _with_count(cuts: DataFrame, frequent: DataFrame, part: str, name: str) -> DataFrame:
    """Look up how often ``part`` occurs. Single words begin or end very many phrases, so their rows are dealt to several groups."""
    salts = F.when(F.col("words") == 1, F.sequence(F.lit(0), F.lit(_SALTS - 1))).otherwise(F.array(F.lit(0)))
    known = frequent.select("lang", F.col("phrase").alias(part), F.col("count").alias(name), F.explode(salts).alias("salt"))
    salt = F.when(F.instr(part, " ") == 0, F.pmod(F.hash("phrase"), F.lit(_SALTS))).otherwise(0)
    return cuts.withColumn("salt", salt).join(known, ["lang", part, "salt"]).drop("salt")


def collocations(docs: DataFrame, *, text_column: str = "text", lang_column: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Texts are lower-cased (A-Z), cut at ``. , ; : ! ?`` and line ends, and split at spaces and tabs.
    Phrases have 2 to ``max_words`` words and occur at least ``min_count`` times. A phrase is cut
    into two parts where it holds together least, and scores ``floor(1000 * a * n / (l * r))`` there:
    ``a`` counts the phrase, ``l`` and ``r`` its parts and ``n`` all words of the language; of equal
    cuts the first counts. Phrases that only occur inside a longer one are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A null language is ``und``; null and empty
    texts hold no phrases; repeated rows count each time; ties go to the more frequent phrase, then
    by byte order; an empty table gives no rows.
    """
    counts = stored(frequent_phrases(docs, text_column=text_column, lang_column=lang_column, min_count=min_count, max_words=max_words), "phrases")
    frequent = counts.where("words > 0")
    candidates = frequent.where("words > 1").withColumn("parts", F.split("phrase", " "))

    # a longer phrase that always holds a shorter one also fills every length between them
    inner = F.explode(F.array(_joined(F.col("parts"), 1, F.col("words") - 1), _joined(F.col("parts"), 2, F.col("words") - 1)))
    around = candidates.where("words > 2").select("lang", inner.alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    alone = candidates.join(around, ["lang", "phrase"], "left").where("around IS NULL OR around < count")

    cuts = alone.select("lang", "phrase", F.col("count").alias("a"), "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.col("parts"), 1, F.col("k")).alias("head"),
                       _joined(F.col("parts"), F.col("k") + 1, F.size("parts")).alias("tail"))
    cuts = _with_count(_with_count(cuts, frequent, "head", "l"), frequent, "tail", "r")
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    # decimals of 38 digits hold these products exactly
    score = F.expr("CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0)) div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.join(bounded_broadcast(totals), "lang").withColumn("score", score)
    least = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = least.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all ``documents``, by their declared language."""
    return collocations(read_table(spark, data_dir, "documents"))
