import hashlib
import random
import re
from collections import Counter

import xxhash

from tests.llm.conftest import make_docs
from warehouse_etl.llm.components import connected_components
from warehouse_etl.llm.exact_copies import exact_copies
from warehouse_etl.llm.repeated_passages import without_repeats
from warehouse_etl.llm.simhash_clusters import covering_masks, fingerprint_links, simhash_clusters

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_copies_settle_every_row(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    found = exact_copies(odd_docs).collect()
    assert len(found) == len(rows)
    digest = lambda r: hashlib.sha256(_plain(r["text"]).encode()).hexdigest()
    sizes = Counter(map(digest, rows))
    assert Counter((r["doc_id"], r["text_sha256"], r["group_size"]) for r in found) == Counter((r["doc_id"], digest(r), sizes[digest(r)]) for r in rows)
    assert Counter(r["text_sha256"] for r in found if r["kept"]) == dict.fromkeys(sizes, 1)
    best = {}
    for r in rows:
        order = (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0)
        best[digest(r)] = min(best.get(digest(r), order), order)
    assert all(r["keep_id"] == best[r["text_sha256"]][2] for r in found)


def test_exact_copies_tell_texts_apart_late(spark):
    base = "x" * 3000
    found = exact_copies(make_docs(spark, [base + "a", base + "b", base, base + "a"])).collect()
    assert {r["doc_id"]: r["keep_id"] for r in found} == {0: 0, 1: 1, 2: 2, 3: 0}


def test_exact_copies_of_nothing(odd_docs):
    assert exact_copies(odd_docs.limit(0)).collect() == []


def _without_repeats(texts, window):
    words = [WORDS.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    left = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        left.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return left


def test_repeated_passages_match_a_direct_count(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    expected = Counter(zip((r["doc_id"] for r in rows), _without_repeats([r["text"] for r in rows], 35), strict=True))
    assert Counter((r["doc_id"], tuple(r)[1:]) for r in without_repeats(odd_docs).collect()) == expected

    dice = random.Random(3)
    texts = [" ".join(dice.choice("abc") for _ in range(dice.randrange(60))) for _ in range(60)]
    found = {r["doc_id"]: tuple(r)[1:] for r in without_repeats(make_docs(spark, texts), window=7).collect()}
    assert found == dict(enumerate(_without_repeats(texts, 7)))


def test_masks_hide_any_few_bits():
    dice = random.Random(1)
    for bits in (1, 2, 3, 4):
        masks = covering_masks(bits)
        for _ in range(300):
            changed = sum(1 << b for b in dice.sample(range(64), bits))
            assert any(m & changed == 0 for m in masks)


def _fingerprint(text):
    text = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = WORDS.findall(text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, near):
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for a in values:
        for b in values:
            if near(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_simhash_clusters_match_all_pairs(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    prints = [_fingerprint(r["text"]) for r in rows]
    groups = _groups(set(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for r, p in zip(rows, prints, strict=True):
        if r["doc_id"] is not None:
            first[groups[p]] = min(first.get(groups[p], r["doc_id"]), r["doc_id"])
    expected = Counter((r["doc_id"], f"{p:016x}", first[groups[p]]) for r, p in zip(rows, prints, strict=True))
    assert Counter(map(tuple, simhash_clusters(odd_docs).collect())) == expected


def test_large_buckets_give_the_same_components(spark):
    dice = random.Random(5)
    values = {0}
    while len(values) < 150:
        values.add(dice.choice(sorted(values)) ^ sum(1 << dice.randrange(40) for _ in range(dice.randrange(1, 5))))
    expected = _groups(values, lambda a, b: (a ^ b).bit_count() <= 3)
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for most in (512, 2):
        roots = dict(map(tuple, connected_components(fingerprint_links(distinct, 3, paired_bucket=most)).collect()))
        assert {v: roots.get(v, v) for v in values} == expected
