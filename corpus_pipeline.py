"""Prepare a document corpus for training: from raw documents to token ids.

Each stage takes the documents that the stage before it kept and returns those that it keeps, with
all their columns; the last one returns their token ids. Between stages the documents are stored
as Parquet in the session's shared folder.

Documents whose id is null or repeats are told apart and judged each on its own text; of equal
copies the first row as read then stays, otherwise the one with the smallest id. Null and empty
texts have no language and go at the first stage. Further columns are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.llm.benchmark_overlap import benchmark_overlap
from warehouse_etl.llm.exact_copies import exact_copies
from warehouse_etl.llm.language_evidence import languages_of_documents
from warehouse_etl.llm.piece_tokenizer import default_model_file, encode_texts
from warehouse_etl.llm.simhash_clusters import simhash_clusters
from warehouse_etl.llm.tables import read_table, stored, with_unique_key


def _only(docs: DataFrame, key: str, ids: DataFrame, columns: list[str], how: str = "left_semi") -> DataFrame:
    chosen = "chosen_id"
    while chosen in docs.columns:
        chosen += "_"
    return docs.join(ids.select(F.col("doc_id").alias(chosen)), F.col(key) == F.col(chosen), how).select(*columns)


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is known; those without letters or a likely language go."""
    rows, key = with_unique_key(docs)
    return _only(rows, key, languages_of_documents(rows, key).where("accepted"), docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    rows, key = with_unique_key(docs)
    return _only(rows, key, exact_copies(rows, id_column=key).where("kept"), docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    rows, key = with_unique_key(docs)
    return _only(rows, key, simhash_clusters(rows, id_column=key).where("doc_id = component_id"), docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark passage."""
    rows, key = with_unique_key(docs)
    hits = benchmark_overlap(rows, read_table(spark, sf_dir, "benchmark"), id_column=key)
    return _only(rows, key, hits, docs.columns, "left_anti")


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left; each document comes with its ids and the outcome of both checks."""
    return encode_texts(docs, default_model_file())


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
