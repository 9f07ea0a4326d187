"""Phrases, periodic runs and repeated sequences against plain searches over small texts."""

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import make_docs
from warehouse_etl.llm import phrase_collocations
from warehouse_etl.llm.periodic_runs import periodic_runs, run_digests, runs_of
from warehouse_etl.llm.phrase_collocations import collocations
from warehouse_etl.llm.repetition_rules import repetition_rules


def plain_collocations(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: c for p, c in counts.items() if c >= min_count and len(p[1]) > 1}
    inner = {(lang, p[i:j]) for (lang, p), c in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
             if j - i < len(p) and c >= counts[lang, p[i:j]]}
    scored = []
    for (lang, p), a in frequent.items():
        if (lang, p) not in inner:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((lang, -score, -a, " ".join(p).encode(), l, r))
    found, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= top:
            found.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_collocations_equal_a_plain_count(spark, odd_docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrase_collocations, "SHARD_BYTES", shard_bytes)
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b", "new", "york", "c\xe9", "É"], [6, 4, 2, 2, 2, 1], k=rng.randrange(60))) for _ in range(80)]
    texts = [t.replace("new a", "New York City").replace("b b", rng.choice("b. .b b,b b!\nb b\tb".split(" "))) for t in texts]
    docs = make_docs(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, "en")).unionByName(odd_docs)
    expected = plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], 5, 30)
    found = [tuple(r) for r in collocations(docs, min_count=5, top=30).orderBy("lang", "rank").collect()]
    assert found == expected and {r[0] for r in found} == {"en", "und"}
    assert collocations(odd_docs.limit(0)).collect() == []


def test_long_phrases_are_only_mined_around_frequent_pairs(spark, monkeypatch):
    monkeypatch.setattr(phrase_collocations, "SHARD_BYTES", 2000)
    rng = random.Random(4)
    texts = [" ".join(map(str, rng.choices(range(300), k=50))) + ". so it goes on" for _ in range(200)]
    docs = make_docs(spark, texts).select("text", "lang")
    bitmap = np.zeros(phrase_collocations.CANDIDATE_BITS // 8, np.uint8)
    assert phrase_collocations._add_frequent(bitmap, docs, 0, 2, 100)
    shard = phrase_collocations._Shard()
    shard.add(pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)}))
    shard.close()
    # of some 10,000 places only those of "so it goes" and "it goes on", then "so it goes on" are left
    assert [len(places) for length, places, _ in shard.places(bitmap, 2, 4) if length > 2] == [400, 200]


def plain_runs(words, min_words=12):
    found, n = set(), len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            run = words[i : j + period]
            if len(run) >= max(min_words, 2 * period) and not any(all(a == b for a, b in zip(run, run[q:])) for q in range(1, period)):
                found.add((i, len(run), period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_equal_a_plain_search(min_words):
    rng = random.Random(min_words)
    for letters in (1, 2, 2, 3, 4) * 40:
        words = [rng.randrange(letters) for _ in range(rng.randrange(70))]
        if rng.random() < 0.5 and words:
            at, period = rng.randrange(len(words)), rng.randrange(1, 12)
            words[at:] = [words[at + (i % min(period, len(words) - at))] for i in range(len(words) - at)]
        assert sorted(runs_of(words, min_words), key=lambda r: (r[0], r[2])) == plain_runs(words, min_words)


def test_periodic_texts_are_found_and_collapsed(spark, odd_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = words[at : at + rng.randrange(9)] * rng.randrange(6)
        texts.append("  ".join(words))
    docs = make_docs(spark, [*texts, "spam " * 4000]).unionByName(odd_docs.selectExpr("doc_id + 1000 AS doc_id", *odd_docs.columns[1:]))
    found = periodic_runs(docs).collect()
    assert len(found) == docs.count()
    by_id = {r["doc_id"]: r for r in found}
    digests = {r["doc_id"]: r for r in run_digests(periodic_runs(docs)).collect()}
    for doc, text in enumerate(texts):
        words = text.split()
        runs = plain_runs(words)
        assert [tuple(r) for r in by_id[doc]["runs"]] == runs
        inside = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert by_id[doc]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in inside)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(digests[doc])[1:5] == (len(runs), *longest)
        assert digests[doc]["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert digests[doc]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert digests[doc]["collapsed_sha256"] == hashlib.sha256(by_id[doc]["collapsed"].encode()).hexdigest()
    assert [tuple(r) for r in by_id[150]["runs"]] == [(0, 4000, 1)] and by_id[150]["collapsed"] == "spam"
    assert by_id[1000]["runs"] == [] and by_id[1000]["collapsed"] == ""
    assert periodic_runs(odd_docs.limit(0)).collect() == []


def test_repetition_equals_a_plain_search(spark, odd_docs):
    rng = random.Random(7)
    texts = ["a# b\n a# b\na# b\n\n\n", "x " * 200, "<é|ü>\r\n<é|ü>\r\n"]
    for _ in range(150):
        words = [rng.choice("abcdé") * rng.randrange(1, 4) for _ in range(rng.randrange(90))]
        words += words[rng.randrange(len(words) + 1) :] * rng.randrange(3)
        texts.append("".join(w + rng.choice(["  ", "\n", " \t"]) for w in words))
    docs = make_docs(spark, texts, start=100).unionByName(odd_docs)
    found = repetition_rules(docs).collect()
    expected = Counter((r["doc_id"], *plain_repetition(r["text"] or "")) for r in docs.collect())
    assert Counter(tuple(r)[:8] for r in found) == expected
    assert not any(r["kept"] and r["base_failed"] for r in found)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[101]["longest_repeat"] == 199 and by_id[101]["base_failed"]
    assert repetition_rules(odd_docs.limit(0)).collect() == []


def plain_repetition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(8)}
    distinct = lambda k: len({tuple(words[i : i + k]) for i in range(len(words) - k + 1)}) == len(words) - k + 1
    longest = bisect_left(range(1, len(words) + 1), True, key=distinct)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), longest,
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))
