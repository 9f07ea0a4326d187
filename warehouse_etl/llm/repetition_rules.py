"""Rules that reject texts for repeating themselves, from a suffix array of each text's words.

The suffixes of a text are sorted by doubling the compared length. Neighbours in that order share
the longest common prefixes, and the intervals of these are the text's repeated word sequences. For
each word the longest sequence that starts there and occurs again is the prefix it shares with one
of its two neighbours; together these sequences cover all that is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.llm.tables import read_table
from warehouse_etl.llm.text_batches import split_words, text_slices

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
#: Largest part of a text's words that may lie in repeated sequences, and longest such sequence.
MAX_REPEATED_SHARE = 0.3
MAX_REPEAT = 50

_SPACE = np.zeros(256, bool)
_SPACE[[*range(9, 14), 32]] = True
_FIRST_BYTE = np.array([(b & 0xC0) != 0x80 for b in range(256)])  # every character has one
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def longest_repeats(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest word sequence starting there that its text holds twice.

    ``codes`` numbers the words of several texts, which ``offsets`` separate.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    end = offsets[1:][owner]
    key = owner * (int(codes.max()) + 1) + codes
    order, places, suffixes = np.argsort(key), np.arange(n), np.arange(n)
    key, ranks, levels, length = key[order], np.zeros(n + 1, np.int64), [], 1
    suffixes = order.copy()
    while True:
        # suffixes that agree so far share a rank: where their group starts in the order
        begins = np.concatenate([[True], key[1:] != key[:-1]])
        groups = np.flatnonzero(begins)
        sizes = np.diff(np.concatenate([groups, [len(key)]]))
        ranks[suffixes[places]] = np.repeat(places[groups], sizes)
        levels.append(ranks.copy())
        places = places[np.repeat(sizes > 1, sizes)]
        if not len(places):
            break
        tied = suffixes[places]
        after = np.where(tied + length < end[tied], ranks[np.minimum(tied + length, n)] + 1, 0)
        key = ranks[tied] * (n + 1) + after
        order = np.argsort(key)
        key, suffixes[places] = key[order], tied[order]
        length *= 2
    one, other = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n + 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = (one < end[suffixes[:-1]]) & (other < end[suffixes[1:]])
        step = np.where(inside & (levels[level][one] == levels[level][other]), 1 << level, 0)
        common[1:n] += step
        one, other = one + step, other + step
    found = np.zeros(n, np.int64)
    found[suffixes] = np.maximum(common[:-1], common[1:])
    return found


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    owner = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy(zero_copy_only=False))
    flat = lines.flatten()
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0)
    coded = flat.filter(worded).dictionary_encode()
    owner = owner[worded.to_numpy(zero_copy_only=False)]
    size = len(coded.dictionary) + 1
    distinct = np.unique(owner * size + coded.indices.to_numpy(zero_copy_only=False)) // size
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def repetition_rules(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", max_share: float = MAX_REPEATED_SHARE,
                     max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Measure each text and judge whether it repeats itself too much.

    Returns one row per input row: ``doc_id, n_words, word_chars`` (characters in words),
    ``n_symbols`` (any of ``# * $ % & | < >``), ``n_dup_lines`` (lines with a word that equal an
    earlier one), ``n_repeat_words`` (words in sequences of 8 or more that occur again),
    ``longest_repeat`` (words of the longest sequence found twice), ``base_failed`` (under 20 words,
    or over 30% of them repeated) and ``kept``. A text is kept if it passes these and no more than
    ``max_share`` of its words are repeated, in sequences of at most ``max_repeat`` words.

    Words are cut at ASCII white space. Null and empty texts have no words and are not kept; rows
    with a repeated or null id each get their own row.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                words, offsets = split_words(texts)
                repeats = longest_repeats(words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), offsets)
                long = np.flatnonzero(repeats >= REPEAT_WORDS)
                marks = np.zeros(len(words) + 1, np.int64)
                np.add.at(marks, long, 1)
                np.add.at(marks, long + repeats[long], -1)
                longest = np.zeros(part.num_rows, np.int64)
                np.maximum.at(longest, np.repeat(np.arange(part.num_rows), np.diff(offsets)), repeats)
                # the bytes of all texts lie in one buffer
                starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
                columns = {
                    "doc_id": part.column("doc_id"), "n_words": np.diff(offsets),
                    "word_chars": _sums(_FIRST_BYTE[data] & ~_SPACE[data], starts - starts[0]),
                    "n_symbols": _sums(_SYMBOL[data], starts - starts[0]), "n_dup_lines": _repeated_lines(texts),
                    "n_repeat_words": _sums(np.cumsum(marks[:-1]) > 0, offsets), "longest_repeat": longest,
                }
                yield pa.RecordBatch.from_pydict({name: pa.array(c) if isinstance(c, np.ndarray) else c for name, c in columns.items()})

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    calm = (F.col("n_repeat_words") <= max_share * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return rows.mapInArrow(measure, schema).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & calm)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of all ``documents``."""
    return repetition_rules(read_table(spark, data_dir, "documents"))
