"""SentencePiece models run by the tokenizers library, checked against the model itself."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import compress
from operator import eq, not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from warehouse_etl.llm.tables import read_table
from warehouse_etl.llm.text_batches import text_slices
from warehouse_etl.llm.word_cache import PartEncoder

SPACE = "▁"
_UNIGRAM, _BPE = 1, 2
_CONTROL = 3


def rebuild_tokenizer(model: sentencepiece_model_pb2.ModelProto) -> Tokenizer:
    """A ``tokenizers`` tokenizer with the vocabulary, scores and text rules of a SentencePiece model.

    Unigram models keep their piece scores. For BPE models the scores are the merge order: every
    way to join two pieces into a third becomes a merge, best score first. Characters outside the
    vocabulary become bytes where the model says so.
    """
    pieces, rules, trained = list(model.pieces), model.normalizer_spec, model.trainer_spec
    if trained.model_type == _UNIGRAM:
        kind = models.Unigram([(p.piece, p.score) for p in pieces], unk_id=trained.unk_id, byte_fallback=trained.byte_fallback)
    elif trained.model_type == _BPE:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        joins = [
            (-p.score, ids[p.piece[:k]], ids[p.piece[k:]], (p.piece[:k], p.piece[k:]))
            for p in pieces if p.type == 1
            for k in range(1, len(p.piece)) if p.piece[:k] in ids and p.piece[k:] in ids
        ]
        kind = models.BPE(ids, [j[-1] for j in sorted(joins)], unk_token=pieces[trained.unk_id].piece, fuse_unk=True,
                          byte_fallback=trained.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(kind)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    unspaced = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *unspaced])
    tokenizer.add_special_tokens([AddedToken(p.piece, normalized=False, special=True) for p in pieces if p.type == _CONTROL])
    tokenizer.encode_special_tokens = True
    return tokenizer


def _words_stand_alone(model: sentencepiece_model_pb2.ModelProto) -> bool:
    """Whether a text's words can be encoded one by one: no piece joins a word to the next, and texts are used as they are."""
    rules = model.normalizer_spec
    plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    return plain and not any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)


def _lists(ids: list[np.ndarray | list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int32)))


def encode_texts(docs: DataFrame, model_file: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and check the ids against the model.

    Returns one row per input row: ``doc_id``, ``text``, ``ids`` of the rebuilt tokenizer,
    ``same_ids`` (SentencePiece gives the same) and ``round_trip`` (decoding them gives the text
    back). Where no piece joins two words, each distinct word is encoded, checked and decoded once
    per task; other texts whole. Null and empty texts have no ids; rows that repeat an id each get
    their own row. Batches are encoded by as many threads as the task may use (``RAYON_NUM_THREADS``).
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    threads = int(docs.sparkSession.conf.get("spark.task.cpus", "1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        processor = SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto.FromString(processor.serialized_model_proto())
        tokenizer, by_word = rebuild_tokenizer(model), _words_stand_alone(model)
        space = processor.piece_to_id(SPACE)
        different: set[str] = set()
        changed: set[str] = set()

        def encode_whole(texts: list[str]) -> tuple[list[list[int]], list[bool], list[bool]]:
            ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
            return ids, list(map(eq, ids, processor.encode(texts, num_threads=threads))), list(map(eq, decoded, texts))

        def encode_words(words: list[str]) -> list[list[int]]:
            ids, same, back = encode_whole(words)
            different.update(compress(words, map(not_, same)))
            changed.update(compress(words, map(not_, back)))
            # an empty word is the marker of a space alone, which an empty text has not
            return [i if word else [space] for word, i in zip(words, ids, strict=True)]

        encode_parts = PartEncoder(encode_words)
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                n = len(texts)
                found: list[np.ndarray | list[int]] = [[]] * n
                same, back = np.ones(n, bool), np.ones(n, bool)
                # runs of spaces can share a piece, so such texts are encoded whole
                single = pc.invert(pc.match_substring_regex(texts, f"^ |  |{SPACE}")) if by_word else pa.array([False] * n)
                single = pc.and_(single, pc.greater(pc.binary_length(texts), 0)).to_numpy(zero_copy_only=False)
                if single.any():
                    words = pc.split_pattern(texts.filter(pa.array(single)), " ")
                    flat, lengths = words.flatten(), words.value_lengths().to_numpy()
                    ids, ends = encode_parts(flat)
                    cuts = ends[np.concatenate([[0], np.cumsum(lengths)])]
                    places = np.flatnonzero(single)
                    for i, low, high in zip(places, cuts[:-1], cuts[1:], strict=True):
                        found[i] = ids[low:high]
                    for flags, exceptions in ((same, different), (back, changed)):
                        if exceptions:
                            bad = pc.is_in(flat, value_set=pa.array(list(exceptions), pa.string())).to_numpy(zero_copy_only=False)
                            flags[np.repeat(places, lengths)[bad]] = False
                others = np.flatnonzero(~single)
                whole, same[others], back[others] = encode_whole(texts.take(pa.array(others)).to_pylist())
                for i, ids in zip(others, whole, strict=True):
                    found[i] = ids
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), texts, _lists(found), pa.array(same), pa.array(back)],
                                                 ["doc_id", "text", "ids", "same_ids", "round_trip"])

    return rows.mapInArrow(run, "doc_id long, text string, ids array<int>, same_ids boolean, round_trip boolean")


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of all ``documents``, with the outcome of both checks."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), model_file or default_model_file())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "same_ids", "round_trip")
