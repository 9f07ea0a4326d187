"""Licence notices in texts, found through a positional index of rare words; SQL functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_etl.llm.tables import read_table, stored

#: Phrases that name a licence outright, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Short statements that put a text under a licence, with their labels.
STATEMENTS = {
    "licensed under cc by 4": "cc-by",
    "licensed under cc by sa 4": "cc-by-sa",
    "licensed under cc by nc 4": "cc-by-nc",
    "licensed under a creative commons": "cc",
}

#: Words of the usual licence notices: label, notice, and the phrase that must be there word for word.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files the software to deal in the software without restriction including without limitation the"
            " rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
     "free of charge to any person"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with"
               " the license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by"
               " applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"
               " without warranties or conditions of any kind either express or implied", "apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
            " public license as published by the free software foundation either version 3 of the license or at your option any"
            " later version", "gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general"
             " public license as published by the free software foundation either version 2 1 of the license or at your option"
             " any later version", "gnu lesser general public license"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general"
             " public license as published by the free software foundation either version 3 of the license or at your option any"
             " later version", "gnu affero general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not"
            " distributed with this file you can obtain one at http mozilla org mpl 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met redistributions of source code must retain the above copyright notice this list of"
            " conditions and the following disclaimer", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
            " granted provided that the above copyright notice and this permission notice appear in all copies",
     "for any purpose with or without fee"),
)
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
ANY_CASE_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
RARE_WORDS = 8
MIN_COVER = 0.5
PHRASE_SCORE = 0.25


def licence_scan(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_cover: float = MIN_COVER) -> DataFrame:
    """Label the licences that each text names or quotes.

    ASCII letters are lower-cased; digits, ASCII letters and all other characters beyond ASCII make
    words. The inverse document frequency of every licence word is counted over all texts. A notice
    is indexed by the ``RARE_WORDS`` rarest words around its mandatory phrase, and by the phrase. Each
    text looks up the rare words that it holds; those standing where the notice has them are added up
    by weight. The notice counts if they reach ``min_cover`` of all its rare words and its phrase is
    complete, so a text that only mentions the phrase is not taken for the notice.

    Returns one row per input row: ``doc_id, n_words, n_base`` (places of a licence phrase),
    ``first_word, last_word`` (smallest and largest start, null without one), ``base_labels,
    labels`` (sorted, comma-joined, empty if none) and ``score``: the best cover of a notice,
    ``PHRASE_SCORE`` if there is only a phrase or a short statement, else 0. Null texts count as empty.
    """
    spark = docs.sparkSession
    entries = [(label, phrase, phrase) for phrases in (PHRASES, STATEMENTS) for phrase, label in phrases.items()] + list(NOTICES)
    postings = []
    for number, (label, notice, phrase) in enumerate(entries):
        words, needed = notice.split(), phrase.split()
        start = next(i for i in range(len(words)) if words[i : i + len(needed)] == needed)
        postings += [(number, label, number < len(PHRASES), word, i, start <= i < start + len(needed)) for i, word in enumerate(words)]
    vocabulary = sorted({p[3] for p in postings})

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words_of = lambda t: F.regexp_extract_all(t, F.lit(WORD), F.lit(0))
    present = docs.select(F.explode(F.array_intersect(words_of(F.lower(text)), F.array(*map(F.lit, vocabulary)))).alias("word"))
    seen = {r["word"]: r["n"] for r in present.groupBy("word").agg(F.count("*").alias("n")).collect()}  # one row per licence word
    rarest = {}
    for number in range(len(entries)):
        words = {p[3] for p in postings if p[0] == number and not p[5]} & seen.keys()
        rarest[number] = set(sorted(words, key=lambda w: (seen.get(w, 0), w))[:RARE_WORDS])
    index = [p for p in postings if p[5] or p[3] in rarest[p[0]]]
    table = spark.createDataFrame(index, "notice int, label string, base boolean, word string, offset int, needed boolean")
    documents = F.lit(float(max([1, *seen.values()])))
    counts = spark.createDataFrame([(w, float(seen.get(w, 0))) for w in vocabulary], "word string, n double")
    table = table.join(counts, "word").withColumn("weight", F.log1p(documents / (F.col("n") + 1))).drop("n")
    rare_weight = F.sum(F.when(~F.col("needed"), F.col("weight")))
    totals = table.groupBy("notice").agg(rare_weight.alias("total"), F.count_if("needed").alias("phrase_words"))
    table = table.join(totals, "notice")

    # A text without the rarest word of any phrase holds no notice; only the others are cut into words.
    # Words of a few letters are left out here, as they stand inside many others.
    lookups = {min(phrase.split(), key=lambda w: (len(w) < 5, seen.get(w, 0), w)) for _, _, phrase in entries}
    indexed = sorted({p[3] for p in index})
    exact = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.transform(words_of(exact), lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at"))))
    possible = reduce(Column.__or__, [F.contains(F.col("folded"), F.lit(w)) for w in sorted(lookups)])
    scanned = stored(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.lower(text).alias("folded")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            F.regexp_count("text", F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"), F.when(possible, F.array_compact(found)).alias("found"),
        ),
        "licence-words",
    )
    agreeing = scanned.select("row", F.inline("found")).join(F.broadcast(table), "word")
    places = agreeing.groupBy("row", "notice", (F.col("at") - F.col("offset")).alias("start")).agg(
        F.first("label").alias("label"), F.first("base").alias("base"), F.coalesce(rare_weight / F.first("total"), F.lit(0.0)).alias("cover"),
        (F.count_if("needed") == F.first("phrase_words")).alias("complete"),
    ).withColumn("named", F.col("notice") < len(PHRASES) + len(STATEMENTS))
    places = places.where(F.col("complete") & (F.col("named") | (F.col("cover") >= min_cover)))

    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    base, start = F.col("base"), F.col("start").cast("long")
    by_row = places.groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, start)).alias("first_word"), F.max(F.when(base, start)).alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"), joined(F.collect_set("label")).alias("labels"),
        F.max(F.when(F.col("named"), F.lit(PHRASE_SCORE)).otherwise(F.least(F.col("cover"), F.lit(1.0)))).alias("score"),
    )
    return scanned.drop("found").join(by_row, "row", "left").drop("row").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in all ``documents``."""
    return licence_scan(read_table(spark, data_dir, "documents"))
