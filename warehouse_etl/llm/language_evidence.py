"""Language of texts from several kinds of evidence, combined by Bayes' rule.

What a text's letters say is combined with the language its markup declares, with the suffix of
its address, and with what else its host publishes. How far a declaration or a suffix can be
trusted is counted in the corpus itself, and hosts with few texts lean on their suffix and on the
whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warehouse_etl.llm.tables import read_table, stored
from warehouse_etl.llm.text_batches import text_slices
from warehouse_etl.llm.web_derivatives import plain_text
from warehouse_etl.session import bounded_broadcast

#: Tags that name no language: empty, uncoded, several, undetermined, none.
NO_LANGUAGE = ("", "mis", "mul", "und", "zxx")
CODES = 1 << 14
#: Log-probability of a letter group if all are equally likely; a text that fits no language better is in none of them.
BACKGROUND = -float(np.log(CODES))
TRAINING_ROWS = 1000
#: A text counts as at most this many independent letter groups, since neighbours overlap.
TEXT_WEIGHT = 40
#: Texts that a host needs before its own mix of languages outweighs that of its suffix.
HOST_WEIGHT = 20.0
MIN_CONFIDENCE = 0.5


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-byte groups of the letters of all texts, each text's first group, and whether it has letters.

    ASCII letters are lower-cased; every run of other ASCII characters is one space.
    """
    strings = pc.fill_null(pc.replace_substring_regex(pc.utf8_lower(texts), "[\\x00-\\x60\\x7B-\\x7F]+", " "), " ")
    letters = pc.greater(pc.binary_length(pc.ascii_trim(strings, " ")), 0).to_numpy(zero_copy_only=False)
    strings = pc.binary_join_element_wise("", strings, "  ", " ")
    sizes = pc.binary_length(strings).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join([*strings.cast(pa.binary()).to_pylist(), b"  "]), np.uint8).astype(np.uint32)
    groups = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    hashed = (groups * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
    return hashed, np.concatenate([[0], np.cumsum(sizes)])[:-1], letters


def known_languages(labelled: DataFrame) -> tuple[str, ...]:
    """The languages that ``labelled(text, label)`` has texts of."""
    named = labelled.where(F.col("text").isNotNull() & F.col("label").isNotNull() & ~F.col("label").isin(*NO_LANGUAGE))
    return tuple(sorted(r["label"] for r in named.select("label").distinct().collect())) or ("und",)


def letter_model(labelled: DataFrame, languages: tuple[str, ...], rows_per_language: int = TRAINING_ROWS) -> np.ndarray:
    """Log-probabilities of letter groups per language, from about ``rows_per_language`` texts of each.

    ``labelled`` has ``text`` and ``label``. A hash deals each language's texts into 4,096 parts, and
    the sample is as many whole parts as hold enough of them; only the sums of its group counts reach
    the driver.
    """
    usable = labelled.where(F.col("label").isin(*languages) & F.col("text").isNotNull())
    usable = usable.withColumn("part", F.shiftrightunsigned(F.xxhash64("text"), 52))
    parts = usable.groupBy("label", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("label").orderBy("part")) - F.col("n")
    ends = parts.withColumn("before", before).where(F.col("before") < rows_per_language).groupBy("label").agg(F.max("part").alias("end"))
    sample = usable.join(F.broadcast(ends), "label").where("part <= end")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                for label in part.column("label").unique():
                    codes, _, _ = _codes(part.column("text").filter(pc.equal(part.column("label"), label)))
                    sums = np.bincount(codes, minlength=CODES)
                    seen = np.flatnonzero(sums)
                    names = pa.array([label.as_py()] * len(seen), pa.string())
                    yield pa.RecordBatch.from_arrays([names, pa.array(seen, pa.int32()), pa.array(sums[seen], pa.int64())], ["label", "code", "n"])

    table = np.zeros((CODES, len(languages)))
    counts = sample.select("text", "label").mapInArrow(count, "label string, code int, n long").groupBy("label", "code").agg(F.sum("n"))
    for label, code, n in counts.collect():
        table[code, languages.index(label)] = n
    # Unseen groups of a language with few texts stay less likely than BACKGROUND, or it would take in every foreign text.
    total = np.maximum(table.sum(0), 1)
    unseen = np.minimum(0.5, total / (2 * CODES))
    return np.log((table + unseen) / (total + unseen * CODES)).astype(np.float32)


def identify_languages(rows: DataFrame, model: np.ndarray, *, languages: tuple[str, ...],
                       min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Name the language of each row of ``rows(id, text, declared, suffix, host)``.

    Any column may be null; missing evidence changes nothing. Returns one row per input row: ``id,
    language, confidence, by_text`` (the language by letters alone) and ``accepted``. A row is not
    accepted if no language reaches ``min_confidence``, or, whatever the other evidence says, if it has
    no letters or letters unlike those of every language. ``by_text`` is null in the latter cases, and
    ``language`` is still the likeliest.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                codes, first, letters = _codes(part.column("text"))
                sizes = np.diff(np.append(first, len(codes)))
                sums = np.stack([np.add.reduceat(model[:, k][codes], first) for k in range(len(languages))], axis=1)
                # The last three groups are the gap before the next text; in a short text they would outweigh the letters.
                gap = (first + sizes)[:, None] - np.arange(1, 4)
                sums -= model[codes[gap]].sum(1)
                sizes -= 3
                known = letters & (sums.max(1) > BACKGROUND * sizes)
                sums -= sums.max(1, keepdims=True)
                sums *= np.minimum(1, TEXT_WEIGHT / sizes)[:, None]
                sums[~known] = 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("id", "declared", "suffix", "host")]
                    + [pa.array(known), pa.array(sums.astype(np.float64).tolist(), pa.list_(pa.float64()))],
                    ["id", "declared", "suffix", "host", "known", "likelihood"],
                )

    kinds = "id long, declared string, suffix string, host string, known boolean, likelihood array<double>"
    scored = rows.select("id", "text", "declared", "suffix", "host").mapInArrow(score, kinds)
    best = lambda values: F.array_position(values, F.array_max(values)).cast("int") - 1
    scored = stored(scored.withColumn("guess", F.when(F.col("known"), best(F.col("likelihood")))), "letter-scores")

    size = len(languages)
    per_language = lambda weight: F.array(*[F.sum(F.when(F.col("guess") == k, weight).otherwise(0.0)) for k in range(size)])
    counted = scored.where("guess IS NOT NULL").groupBy("declared", "suffix", "host").agg(per_language(F.lit(1.0)).alias("n"))
    sums = lambda: F.array(*[F.sum(F.col("n")[k]) for k in range(size)])
    whole = list((counted.agg(sums().alias("n")).first()["n"] or [0.0] * size))
    whole = [float(n or 0) for n in whole]
    prior = [(n + 1) / (sum(whole) + size) for n in whole]

    def trusted(column: str) -> DataFrame:
        """Log-probability of each value of ``column`` given each language, smoothed towards the value's overall share."""
        seen = counted.where(F.col(column).isNotNull()).groupBy(column).agg(sums().alias("n"))
        share = F.aggregate("n", F.lit(0.0), lambda a, b: a + b) / F.lit(max(1.0, sum(whole)))
        logs = F.array(*[F.log((F.col("n")[k] + share + 0.01) / F.lit(whole[k] + 1.01)) for k in range(size)])
        return seen.select(column, logs.alias(f"{column}_log"))

    mixed = lambda n, parent: F.array(*[
        (F.col(n)[k] + HOST_WEIGHT * parent[k]) / (F.aggregate(n, F.lit(0.0), lambda a, b: a + b) + HOST_WEIGHT) for k in range(size)
    ])
    everywhere = F.array(*map(F.lit, prior))
    by_suffix = counted.where("suffix IS NOT NULL").groupBy("suffix").agg(sums().alias("n")).select("suffix", mixed("n", everywhere).alias("above"))
    by_host = counted.where("host IS NOT NULL").groupBy("host", "suffix").agg(sums().alias("n"))
    by_host = by_host.join(by_suffix, "suffix", "left").withColumn("above", F.coalesce("above", everywhere))
    by_host = by_host.select("host", F.col("suffix").alias("host_suffix"), mixed("n", F.col("above")).alias("host_mix"))

    host = bounded_broadcast(by_host)
    joined = (
        scored.join(bounded_broadcast(trusted("declared")), "declared", "left")
        .join(bounded_broadcast(trusted("suffix")), "suffix", "left")
        .join(host, (scored.host == by_host.host) & scored.suffix.eqNullSafe(F.col("host_suffix")), "left")
    )
    part = lambda name, k: F.coalesce(F.col(name)[k], F.lit(0.0))
    # The mix of a known host already holds what its suffix says.
    total = [
        F.col("likelihood")[k] + part("declared_log", k)
        + F.coalesce(F.log(F.col("host_mix")[k]), F.lit(float(np.log(prior[k]))) + part("suffix_log", k))
        for k in range(size)
    ]
    ranked = joined.select("id", "known", "guess", F.array(*total).alias("total")).withColumn("most", F.array_max("total"))
    confidence = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most")))
    names = F.array(*map(F.lit, languages))
    named = ranked.select("id", F.get(names, best(F.col("total"))).alias("language"), confidence.alias("confidence"),
                          F.get(names, "guess").alias("by_text"), "known")
    return named.withColumn("accepted", F.col("known") & (F.col("confidence") >= min_confidence)).drop("known")


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.col("lang").alias("label"))


def document_evidence(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents as evidence: their source is the host, their language tag the declaration."""
    none = F.lit(None).cast("string")
    return docs.select(F.col(id_column).cast("long").alias("id"), "text", F.col("lang").alias("declared"), none.alias("suffix"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as evidence: visible text, the language of the html tag, the address's suffix and host."""
    host = F.lower(F.expr("try_parse_url(url, 'HOST')"))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^<>]*\slang=[\"']?([a-z]{2,3})", 1))
    suffix = F.substring_index(host, ".", -1)
    rows = pages.select(F.col("page_id").cast("long").alias("id"), F.coalesce("html", F.lit("")).alias("text"),
                        F.nullif(declared, F.lit("")).alias("declared"), suffix.alias("suffix"), host.alias("host"))

    def visible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.set_column(1, "text", pa.array(map(plain_text, part.column("text").to_pylist()), pa.string()))

    return rows.mapInArrow(visible, rows.schema)


def languages_of_documents(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Languages of ``docs(text, lang, source)``, with letters learned from their own language tags."""
    languages = known_languages(_labelled(docs))
    found = identify_languages(document_evidence(docs, id_column), letter_model(_labelled(docs), languages), languages=languages)
    return found.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all ``documents``."""
    return languages_of_documents(read_table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all web ``pages``, with letters learned from the language tags of ``documents``."""
    labelled = _labelled(read_table(spark, data_dir, "documents"))
    languages = known_languages(labelled)
    found = identify_languages(page_evidence(read_table(spark, data_dir, "pages")), letter_model(labelled, languages), languages=languages)
    return found.withColumnRenamed("id", "page_id")
