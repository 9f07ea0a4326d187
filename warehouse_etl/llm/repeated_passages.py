"""Removal of word passages that occur more than once in a corpus, by fixed-block anchors.

A passage of ``window`` words always contains one whole block of ``(window + 1) // 2`` words that
starts at a multiple of that length. Those non-overlapping blocks of every text are the index, and
every run of that many words in every text probes it. Around each hit, the windows that contain it
are compared whole, which extends the hit to the maximal repeat on both sides.

Word runs are dealt to buckets by the smallest three-word hash inside them. Neighbouring runs
mostly share it, so they travel and come back as one span. Only hashes are shuffled, never pairs of
occurrences: a passage shared by very many texts costs as much as that many single ones, and its
repeats within one slice of texts are settled in place, with one of them standing for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.llm.tables import read_table, stored, with_unique_key
from warehouse_etl.llm.text_batches import split_words, text_slices
from warehouse_etl.session import bounded_broadcast

WINDOW_WORDS = 35
#: Text bytes whose word runs meet in one bucket; bounds the memory of the task that compares them.
BUCKET_BYTES = 24 << 20
_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_PACKED = "bucket int, found boolean, docs binary, starts binary, lengths binary, hashes binary"
_SPANS = "doc long, first int, last int"
_PACKED_TYPES = pa.schema([("bucket", pa.int32()), ("found", pa.bool_()), ("docs", pa.binary()), ("starts", pa.binary()),
                    ("lengths", pa.binary()), ("hashes", pa.binary())])


def _word_hashes(words: pa.Array) -> np.ndarray:
    coded = words.dictionary_encode()
    each = [xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()]
    return np.array(each, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def _run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position, from prefix sums of a polynomial modulo 2**64."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(n, _BASE, np.uint64))
    back = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    found = (sums[length:] - sums[:-length]) * back[: n - length + 1]
    found = (found ^ (found >> np.uint64(32))) * _SPREAD
    return found ^ (found >> np.uint64(29))


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _planes(values: np.ndarray) -> bytes:
    """The bytes of ``values``, all first bytes first and so on, which compresses better."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _spans(places: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring ``places`` of the same text into spans ``(doc, first, last)``."""
    if not len(places):
        return docs[:0], starts[:0], starts[:0]
    begins = np.concatenate([[True], (np.diff(places) != 1) | (docs[1:] != docs[:-1]) | (np.diff(starts) != 1)])
    ends = np.concatenate([begins[1:], [True]])
    return docs[begins], starts[begins], starts[ends]


def _pack(docs: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, length: int, block: int, buckets: int,
          wanted: np.ndarray | None) -> Iterator[dict]:
    """Deal the runs of ``length`` words of a slice of texts to buckets, one row for each bucket.

    ``wanted`` says which starts count (default: all). Of runs equal within the slice only one is
    sent, one at a multiple of ``block`` if there is any; the places of all are already known to
    repeat and leave as a row marked ``found``.
    """
    runs = _run_hashes(hashes, length)
    if not len(runs):
        return
    owner = np.repeat(np.arange(len(docs)), np.diff(offsets))[: len(runs)]
    at = np.arange(len(runs))
    good = at + length <= offsets[1:][owner]
    if wanted is not None:
        good &= wanted[: len(runs)]
    places = np.flatnonzero(good)
    if not len(places):
        return
    least = _least_in_window(_run_hashes(hashes, 3), length - 2)[places]
    owner, position, values = owner[places], (places - offsets[:-1][owner[places]]).astype(np.int32), runs[places]

    order = np.argsort((values & ~np.uint64(1)) | (position % block != 0), kind="stable")
    same = np.concatenate([[False], (values[order][1:] | np.uint64(1)) == (values[order][:-1] | np.uint64(1))])
    repeated = same.copy()
    repeated[:-1] |= same[1:]
    if repeated.any():
        known = np.sort(order[repeated])
        doc, first, last = _spans(places[known], docs[owner[known]], position[known])
        yield {"bucket": int(values[order[0]] % np.uint64(buckets)), "found": True, "docs": _planes(doc),
               "starts": _planes(first), "lengths": _planes(last - first + 1), "hashes": b""}
    sent = np.sort(order[~same])
    owner, position, values, places = owner[sent], position[sent], values[sent], places[sent]
    bucket = (least[sent] % np.uint64(buckets)).astype(np.int64)

    begins = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (np.diff(owner) != 0) | (np.diff(bucket) != 0)]))
    lengths = np.diff(np.concatenate([begins, [len(places)]]))
    dealt = np.argsort(bucket[begins], kind="stable")
    begins, lengths = begins[dealt], lengths[dealt]
    cuts = np.flatnonzero(np.diff(bucket[begins])) + 1
    for some, long in zip(np.split(begins, cuts), np.split(lengths, cuts), strict=True):
        ends = np.cumsum(long)
        picked = np.repeat(some - (ends - long), long) + np.arange(ends[-1])
        yield {"bucket": int(bucket[some[0]]), "found": False, "docs": _planes(docs[owner[some]]),
               "starts": _planes(position[some]), "lengths": _planes(long.astype(np.int32)),
               "hashes": _planes(values[picked])}


def _repeats(block: int | None) -> Callable[[pa.Table], pa.Table]:
    """Spans of the runs of one bucket that occur again; with ``block``, only where one of them is an indexed block."""

    def run(group: pa.Table) -> pa.Table:
        out = []
        rows = group.select(["found", "docs", "starts", "lengths", "hashes"]).to_pylist()
        read = [(r["found"], _from_planes(r["docs"], np.int64), _from_planes(r["starts"], np.int32),
                 _from_planes(r["lengths"], np.int32), r["hashes"]) for r in rows]
        out += [(d, s, s + n - 1) for found, d, s, n, _ in read if found]
        sent = [r for r in read if not r[0]]
        if sent:
            lengths = np.concatenate([r[3] for r in sent]).astype(np.int64)
            values = np.concatenate([_from_planes(r[4], np.uint64) for r in sent])
            ends = np.cumsum(lengths)
            position = np.repeat(np.concatenate([r[2] for r in sent]) - (ends - lengths), lengths) + np.arange(ends[-1])
            order = np.argsort(values)
            first = np.flatnonzero(np.concatenate([[True], np.diff(values[order]) != 0]))
            hit = np.diff(np.concatenate([first, [len(order)]])) > 1
            if block:
                hit &= np.logical_or.reduceat(position[order] % block == 0, first)
            again = np.zeros(len(order), bool)
            again[order] = np.repeat(hit, np.diff(np.concatenate([first, [len(order)]])))
            places = np.flatnonzero(again)
            doc = np.repeat(np.concatenate([r[1] for r in sent]), lengths)
            out.append(_spans(places, doc[places], position[places].astype(np.int32)))
        doc, first, last = (np.concatenate([o[i] for o in out]) for i in range(3))
        return pa.table({"doc": doc, "first": first.astype(np.int32), "last": last.astype(np.int32)})

    return run


def _marked(batch: pa.RecordBatch, offsets: np.ndarray, before: int, after: int) -> np.ndarray:
    """Which words lie in a text's spans, each widened by ``before`` and ``after`` words."""
    marks = np.zeros(offsets[-1] + 1, np.int64)
    spans = batch.column("spans")
    counts = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    if counts.sum():
        flat = spans.flatten()
        owner = np.repeat(np.arange(len(counts)), counts)
        low, high = offsets[:-1][owner], offsets[1:][owner]
        first, last = (flat.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("first", "last"))
        np.add.at(marks, np.clip(low + first - before, low, high), 1)
        np.add.at(marks, np.clip(low + last + 1 + after, low, high), -1)
    return np.cumsum(marks[:-1]) > 0


def _with_spans(rows: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    by_doc = spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return rows.join(bounded_broadcast(by_doc), "doc", how)


def repeated_spans(rows: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Starts of all windows whose words also start elsewhere, as spans ``(doc, first, last)``.

    ``rows`` has a unique ``doc`` number and a ``text``.
    """
    block = (window + 1) // 2
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, offsets = split_words(part.column("text"))
                docs = part.column("doc").to_numpy(zero_copy_only=False)
                if packed := list(_pack(docs, offsets, _word_hashes(words), block, block, buckets, None)):
                    yield pa.RecordBatch.from_pylist(packed, _PACKED_TYPES)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, offsets = split_words(part.column("text"))
                docs = part.column("doc").to_numpy(zero_copy_only=False)
                near = _marked(part, offsets, window - block, 0)
                if packed := list(_pack(docs, offsets, _word_hashes(words), window, 1, buckets, near)):
                    yield pa.RecordBatch.from_pylist(packed, _PACKED_TYPES)

    hits = stored(rows.mapInArrow(probe, _PACKED).groupBy("bucket").applyInArrow(_repeats(block), _SPANS), "anchor-hits")
    around = _with_spans(rows, hits, "inner")
    return stored(around.mapInArrow(extend, _PACKED).groupBy("bucket").applyInArrow(_repeats(None), _SPANS), "repeats")


def without_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a ``window`` of words that also starts anywhere else.

    Words are cut at ASCII white space and compared as they are; all occurrences go, and windows
    are judged on the input. Runs of words are compared by 64-bit hashes. Returns one row per input
    row: ``doc_id, n_words, n_removed, kept`` (the words left, joined by one space). A null text
    has no words; texts shorter than the window are kept whole. Rows that repeat an id are told
    apart, and repeat each other like any two texts.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows, key = with_unique_key(rows)
    rows = rows.select("doc_id", "text", F.col(key).alias("doc"))
    spans = repeated_spans(rows.select("doc", "text"), window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, offsets = split_words(part.column("text"))
                kept = ~_marked(part, offsets, 0, window - 1)
                left = np.concatenate([[0], np.cumsum(kept)])[offsets]
                lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
                n = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(n - np.diff(left)), pc.binary_join(lists, " ")],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return _with_spans(rows, spans, "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of all ``documents`` without their shared passages."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
