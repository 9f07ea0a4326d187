"""Tokenized corpora as Arrow stream files of equal-length sequences.

A corpus is a folder of pairs of files. ``part-*.tokens.arrow`` is an Arrow stream whose batches
hold two fixed-size-list columns, ``input_ids`` (unsigned, 16 bits where the vocabulary allows) and
``mask`` (false on padding). ``part-*.documents.arrow`` says where each document lies in it. Fixed
sizes make every sequence a plain slice of a memory-mapped file: see ``open_sequences``. Documents
are in ascending id order across the parts, and follow each other without gaps inside one.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from warehouse_etl.llm.tables import read_table, stored
from warehouse_etl.llm.text_batches import split_words, text_slices
from warehouse_etl.llm.word_cache import PartEncoder, take_runs
from warehouse_etl.session import scratch_path

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
FILE_TEXT_BYTES = 32 << 20
SLICE_BYTES = 8 << 20
LATIN_LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
ASCII_SIGNS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.whitespace)
# A letter of LATIN_LETTERS and one of ASCII_SIGNS after it; words hold no white space.
_LETTER_THEN_SIGN = r"([A-Za-zÀ-ÖØ-öø-ÿ])([\x00-@\[-`{-\x7F])"
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _files(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _separate_words(tokenizer: Tokenizer) -> bool:
    """Whether white space only separates words for this tokenizer and leaves no trace in the ids."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return ids(" a \t\n b ") == ids("a") + ids("b") and ids("Ab ,c's") == ids("Ab") + ids(",c's")


def _cuts_after_letters(tokenizer: Tokenizer) -> bool:
    """Whether this tokenizer starts a new part at every ASCII sign or digit that follows a Latin letter."""
    if tokenizer.pre_tokenizer is None:
        return False
    text = "".join(letter + sign for sign in ASCII_SIGNS for letter in LATIN_LETTERS)
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    starts = {start for _, (start, _) in tokenizer.pre_tokenizer.pre_tokenize_str(text)}
    return starts.issuperset(m.end(1) for m in re.finditer(_LETTER_THEN_SIGN, text))


class TextEncoder:
    """Encodes arrays of texts to the ids that the tokenizer gives for each whole text.

    White space that leaves no token is dropped first, and each distinct word is looked up once.
    Where the tokenizer allows it, words are also cut before signs that follow a letter, and ASCII
    letters put in lower case, so that ``Word,`` and ``word.`` share a part that is encoded once.
    Tokenizers that encode white space get the whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.encode_parts = PartEncoder(encode)
        self.by_word = _separate_words(tokenizer)
        self.any_case = encode(["The ÉCOLE"]) == encode(["the École"])
        self.cuts = _cuts_after_letters(tokenizer)
        # Words without the signs that special tokens start with cannot hold one in any case.
        self.signs = {re.match("[^A-Za-z]*", t.content)[0] for t in tokenizer.get_added_tokens_decoder().values()}

    def _word_parts(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        # letters may join a mark that follows them, so words with characters from the first mark on stay as they are
        plain = pc.invert(pc.match_substring_regex(words, r"[^\x00-\x{2FF}]"))
        for sign in self.signs:
            plain = pc.and_(plain, pc.invert(pc.match_substring(words, sign)))
        parts = pc.ascii_lower(words) if self.any_case else words
        parts = pc.replace_substring_regex(parts, _LETTER_THEN_SIGN, r"\1 \2") if self.cuts else parts
        return split_words(pc.if_else(plain, parts, words))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat token ids of all ``texts`` and ``len(texts) + 1`` offsets."""
        if not self.by_word:
            return self.encode_parts(texts)
        words, text_offsets = split_words(texts)
        coded = words.dictionary_encode()
        parts, word_offsets = self._word_parts(coded.dictionary)
        ids, part_offsets = self.encode_parts(parts)
        ids, offsets = take_runs(ids, part_offsets[word_offsets], coded.indices.to_numpy(zero_copy_only=False))
        return ids, offsets[text_offsets]


class _SequenceFile:
    """Collects ids and writes them as full sequences; the last one is padded."""

    def __init__(self, sink: pa.NativeFile, dtype: type, length: int):
        self.length, self.dtype = length, dtype
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        self.schema = pa.schema([("input_ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = self.total = self.sequences = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.total += len(ids)
        size = self.length * SEQUENCES_PER_BATCH
        if self.held >= size:
            flat = np.concatenate(self.waiting)
            full = len(flat) // size * size
            for low in range(0, full, size):
                self._write(flat[low : low + size], size)
            self.waiting, self.held = [flat[full:]], len(flat) - full

    def _write(self, ids: np.ndarray, used: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < used)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.stream.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.sequences += len(lists[0])

    def close(self) -> None:
        if self.held:
            flat = np.concatenate(self.waiting)
            self._write(np.pad(flat, (0, -len(flat) % self.length)), len(flat))
        self.stream.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write token files into ``folder``.

    Null texts count as empty and hold the end id only; rows without an id come first, rows that
    repeat one follow each other. Returns the parts in order: ``part, name, n_documents, n_tokens,
    n_sequences, first_token`` (tokens of all parts before). A part is named by the task attempt
    that wrote it, so a repeated task leaves an unlisted file and never a mixed one.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with_ties = rows.withColumn("tie", F.xxhash64("text"))
    ordered = with_ties.repartitionByRange(int(size // FILE_TEXT_BYTES) + 1, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor already use its cores
        tokenizer = Tokenizer.from_file(tokenizer_file)
        dtype = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        encode = TextEncoder(tokenizer)
        part, out = TaskContext.get().partitionId(), None
        for batch in batches:
            for texts in text_slices(batch, max_bytes=SLICE_BYTES):
                if out is None:
                    files, path = _files(folder)
                    files.create_dir(path, recursive=True)
                    name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
                    sink = files.open_output_stream(f"{path}/{name}.tokens.arrow")
                    index_sink = files.open_output_stream(f"{path}/{name}.documents.arrow")
                    out, index, n_documents = _SequenceFile(sink, dtype, sequence_length), pa.ipc.new_stream(index_sink, _DOCUMENTS), 0
                column = texts.column("text")
                ids, cuts = encode(column)
                starts = out.total + cuts[:-1] + np.arange(len(column))
                out.add(np.insert(ids, cuts[1:], end_id))
                index.write_batch(pa.RecordBatch.from_arrays(
                    [texts.column("doc_id"), pa.array(starts), pa.array(np.diff(cuts) + 1)], schema=_DOCUMENTS))
                n_documents += len(column)
        if out is not None:
            out.close()
            index.close()
            sink.close()
            index_sink.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_documents": [n_documents],
                                              "n_tokens": [out.total], "n_sequences": [out.sequences]})

    parts = stored(ordered.mapInArrow(write, "part long, name string, n_documents long, n_tokens long, n_sequences long"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_sequences(file: str) -> pa.Table:
    """Map a local ``.tokens.arrow`` file into memory; any sequence is a slice, read without copying."""
    with pa.memory_map(file) as source:
        return pa.ipc.open_stream(source).read_all()


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the tokens of all documents before it; the checksum is over the ids as
    little-endian unsigned 32-bit integers. Files are read batch by batch, one task for each part.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            files, path = _files(folder)
            with files.open_input_stream(f"{path}/{row['name']}.documents.arrow") as source:
                index = pa.ipc.open_stream(source).read_all()
            starts, lengths = (index[c].to_numpy() for c in ("start", "n_tokens"))
            sums, doc, at = np.zeros(len(starts), np.int64), 0, 0
            with files.open_input_stream(f"{path}/{row['name']}.tokens.arrow") as source:
                for batch in pa.ipc.open_stream(source):
                    ids = batch.column("input_ids").flatten().to_numpy()
                    ids = ids[batch.column("mask").flatten().to_numpy(zero_copy_only=False)].astype("<u4")
                    end = at + len(ids)
                    while doc < len(starts):
                        stop = starts[doc] + lengths[doc]
                        sums[doc] = zlib.crc32(ids[max(starts[doc], at) - at : stop - at], int(sums[doc]))
                        if stop > end:
                            break
                        doc += 1
                    at = end
            yield pa.RecordBatch.from_arrays(
                [index["doc_id"].combine_chunks(), pa.array(starts + row["first_token"]), pa.array(lengths), pa.array(sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    n = max(1, parts.count())
    each = parts.repartitionByRange(n, "part").select("name", "first_token")
    return each.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files in the shared folder and report what the files hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "token-files")
    parts = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file, end_id=1)
    return read_token_files(parts, folder)
