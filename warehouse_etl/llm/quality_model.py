"""Document quality by attention over passages, learned from document labels."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.llm.tables import read_table
from warehouse_etl.llm.text_batches import split_words, text_slices

PASSAGE_WORDS = 32
HIDDEN = 16
STEPS = 250
TRAINING_ROWS = 1500
TRAINING_BYTES = 16384
THRESHOLD = 0.3
#: Kinds of bytes whose share in a passage is a feature.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!", b"|", b"#$%&*", b".,;:?", b"@/\\_=+~^<>", b"\"'()[]{}-")
#: Pairs of neighbouring words are counted in this many hashed groups.
PAIR_GROUPS = 64
FEATURES = len(BYTE_KINDS) + 6 + PAIR_GROUPS


def passage_features(texts: pa.Array, passage_words: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Describe each passage of ``passage_words`` words by its word pairs, characters and repeated words.

    Returns the features of all passages and ``len(texts) + 1`` offsets. A text without words is
    one passage of zeros.
    """
    words, offsets = split_words(texts)
    n = np.diff(offsets)
    counts = np.maximum(1, -(-n // passage_words))
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(n)), counts)
    first = offsets[:-1][owner] + (np.arange(ends[-1]) - (ends - counts)[owner]) * passage_words
    last = np.minimum(first + passage_words, offsets[1:][owner])
    features = np.zeros((len(first), FEATURES), np.float32)
    full = last > first
    if full.any():
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
        cuts = begins[first[full]]
        length = np.maximum(1, begins[last[full]] - cuts).astype(np.float32)
        held = (last - first)[full].astype(np.float32)
        for k, kind in enumerate(BYTE_KINDS):
            table = np.zeros(256, np.uint8)
            table[np.frombuffer(kind, np.uint8)] = 1
            features[full, k] = np.add.reduceat(table[data], cuts, dtype=np.int32) / length
        k = len(BYTE_KINDS)
        features[full, k] = np.add.reduceat((data > 127).view(np.uint8), cuts, dtype=np.int32) / length
        coded = words.dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        passage = np.repeat(np.arange(int(full.sum())), (last - first)[full])
        distinct = np.unique(passage * (len(code) + 1) + code) // (len(code) + 1)
        features[full, k + 1] = np.bincount(distinct, minlength=int(full.sum())) / held
        features[full, k + 2] = length / held / 10
        same = np.concatenate([[0], code[1:] == code[:-1]]).astype(np.int32)
        features[full, k + 3] = np.add.reduceat(same, first[full]) / held
        features[full, k + 4] = held / passage_words
        features[full, k + 5] = np.add.reduceat((sizes == 1).astype(np.int32), first[full]) / held
        hashes = np.array([crc32(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.int64)[code]
        pair = (hashes[:-1] * 31 + hashes[1:]) % PAIR_GROUPS + passage[:-1] * PAIR_GROUPS
        counts = np.bincount(pair[passage[:-1] == passage[1:]], minlength=int(full.sum()) * PAIR_GROUPS)
        features[full, k + 6 :] = counts.reshape(-1, PAIR_GROUPS) / held[:, None]
    return features, np.concatenate([[0], ends])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention: passages are encoded, weighted by learned gates, and scored as one sum."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        shapes = {"encode": (FEATURES + 1, hidden), "value": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden,), "score": (hidden + 1,)}
        self.weights = {k: rng.normal(0, 1.2 / np.sqrt(s[0]), s) for k, s in shapes.items()}

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, offsets[:-1]
        owner = np.repeat(np.arange(len(starts)), np.diff(offsets))
        x = np.hstack([(features - self.mean) / self.scale, np.ones((len(features), 1))])
        code = np.tanh(x @ w["encode"])
        value, gate = np.tanh(code @ w["value"]), _sigmoid(code @ w["gate"])
        raw = (value * gate) @ w["attend"]
        share = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
        share /= np.add.reduceat(share, starts)[owner]
        whole = np.add.reduceat(share[:, None] * code, starts, axis=0)
        score = _sigmoid(whole @ w["score"][:-1] + w["score"][-1])
        return {"x": x, "code": code, "value": value, "gate": gate, "share": share, "whole": whole, "score": score, "owner": owner}

    def gradients(self, f: dict[str, np.ndarray], offsets: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, owner = self.weights, f["owner"]
        error = (f["score"] - labels) / len(labels)
        to_whole = (error[:, None] * w["score"][:-1])[owner]
        to_share = (to_whole * f["code"]).sum(1)
        to_raw = f["share"] * (to_share - np.add.reduceat(f["share"] * to_share, offsets[:-1])[owner])
        gated = to_raw[:, None] * w["attend"]
        to_value = gated * f["gate"] * (1 - f["value"] ** 2)
        to_gate = gated * f["value"] * f["gate"] * (1 - f["gate"])
        to_code = f["share"][:, None] * to_whole + to_value @ w["value"].T + to_gate @ w["gate"].T
        return {
            "encode": f["x"].T @ (to_code * (1 - f["code"] ** 2)), "value": f["code"].T @ to_value, "gate": f["code"].T @ to_gate,
            "attend": (f["value"] * f["gate"]).T @ to_raw, "score": np.append(f["whole"].T @ error, error.sum()),
        }


def fit(features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int = STEPS, rate: float = 0.03) -> AttentionModel:
    """Fit an ``AttentionModel`` to labelled documents by full-batch Adam."""
    least = np.repeat([1e-3, 5e-2], [FEATURES - PAIR_GROUPS, PAIR_GROUPS])  # a few rare word pairs must not outweigh the rest
    model = AttentionModel(features.mean(0), features.std(0) + least)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        slopes = model.gradients(model.forward(features, offsets), offsets, labels)
        for k, g in slopes.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def held_out(id_column: str = "doc_id") -> Column:
    """Rows kept from training: one in five, by the checksum of the id's text."""
    return F.crc32(F.encode(F.coalesce(F.col(id_column).cast("string"), F.lit("")), "UTF-8")) % 5 == 0


def train(
    docs: DataFrame, labels: DataFrame, *, rows_per_class: int = TRAINING_ROWS, longest: int = TRAINING_BYTES
) -> AttentionModel:
    """Fit on at most ``rows_per_class`` labelled documents of each class, none of them held out.

    The sample follows a hash of the ids, so it is the same on every run. Texts of more than
    ``longest`` bytes are left out of it, which bounds the passage features sent to the machine that
    fits the model. Labels other than 0 and 1 do not count; null texts are empty. Without any
    labelled document the model gives every text 0.5.
    """
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    by_hash = lambda label: usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
    short = docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest)
    sample = short.join(F.broadcast(by_hash(0).unionByName(by_hash(1))), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                features, offsets = passage_features(part.column("text"))
                rows = [features[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "passages"])

    rows = sorted(sample.mapInArrow(describe, "doc_id long, quality int, passages binary").collect())
    if not rows:
        model = AttentionModel(np.zeros(FEATURES), np.ones(FEATURES))
        model.weights["score"][:] = 0
        return model
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return fit(np.concatenate(bags).astype(np.float64), offsets, np.array([r["quality"] for r in rows], np.float64))


def quality_scores(docs: DataFrame, model: AttentionModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row, from its text alone; null and empty texts are one empty passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                score = model.forward(*passage_features(part.column("text")))["score"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, with the rows that training never saw marked."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality_scores(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
