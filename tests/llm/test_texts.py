import gzip
import os
import random
import re
import string
import time
import unicodedata
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from tests.llm.conftest import LONG, make_docs
from warehouse_etl.llm import language_evidence as languages
from warehouse_etl.llm import web_derivatives
from warehouse_etl.llm.benchmark_overlap import benchmark_overlap
from warehouse_etl.llm.licence_scan import MIN_COVER, NOTICES, PHRASES, licence_scan
from warehouse_etl.llm.piece_tokenizer import encode_texts
from warehouse_etl.llm.quality_model import document_quality, fit, passage_features, quality_scores, train
from warehouse_etl.llm.token_files import ASCII_SIGNS, LATIN_LETTERS, TextEncoder, open_sequences, read_token_files, write_token_files
from warehouse_etl.llm.web_derivatives import as_warc, derive_records, plain_text

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_every_document(odd_docs, tmp_path, name):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    folder = f"file:{tmp_path}/tokens"
    parts = write_token_files(odd_docs, folder, os.path.join(TOKENIZERS, name), end_id=1, sequence_length=64)
    found = sorted(read_token_files(parts, folder).collect(), key=lambda r: r["start"])
    rows = odd_docs.select("doc_id", "text").collect()
    ids = lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
    expected = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, len(ids(r["text"])), zlib.crc32(ids(r["text"]))) for r in rows))
    assert [(r["doc_id"] is not None, r["doc_id"] or 0, r["n_tokens"], r["ids_crc32"]) for r in found] == expected
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1]]

    part = parts.first()
    table = open_sequences(f"{tmp_path}/tokens/{part['name']}.tokens.arrow")
    assert table.num_rows == part["n_sequences"] and table["input_ids"].type.list_size == 64
    assert sum(map(sum, table["mask"].to_pylist())) == part["n_tokens"]


@needs_tokenizers
def test_token_ids_of_letters_with_marks(spark, tmp_path):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    marks = [chr(c) for c in range(0x300, 0x3100) if unicodedata.combining(chr(c))]
    texts = [" ".join(letter + mark + end for mark in marks for end in ("", "Ab")) for letter in string.ascii_letters] + ["J \u030c mot", "J\u030c mot"]
    parts = write_token_files(make_docs(spark, texts), f"file:{tmp_path}/tokens", file, end_id=1)
    found = {r["doc_id"]: r["ids_crc32"] for r in read_token_files(parts, f"file:{tmp_path}/tokens").collect()}
    tokenizer = Tokenizer.from_file(file)
    ids = [np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4") for text in texts]
    assert found == {i: zlib.crc32(one) for i, one in enumerate(ids)}


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_of_letters_with_signs(name):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    pairs = ["".join(f"{letter}{sign} {sign}{letter}{sign}{letter * 2} " for letter in LATIN_LETTERS) for sign in ASCII_SIGNS]
    # Made-up texts with letters that change when normalised, special tokens and parts of them.
    odd = ["İ, aİ. ŉ! Ǆ's", "e\u0301, E\u0301'll \ufb1d, \u0958.", "x<|endoftext|>, <|ENDOFTEXT|> <|a,b|>", "I'll we'RE 'sun' it's.'s a1b22c", "ДА, да. 日本,語", "", " \t"]
    texts = pairs + odd
    ids, cuts = TextEncoder(tokenizer)(pa.array(texts))
    found = [ids[low:high].tolist() for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@needs_tokenizers
def test_words_with_different_signs_are_encoded_once():
    encoder = TextEncoder(Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json")))
    encoder(pa.array([f"{word}{sign}" for word in ("River", "river", "café", "Café") for sign in ",.;:!?"]))
    assert sorted(encoder.encode_parts.parts.to_pylist()) == sorted(["river", "café", *",.;:!?"])


@needs_tokenizers
def test_pieces_of_a_unigram_model(spark, odd_docs, tmp_path):
    """The vocabulary of a BPE model with its scores, read as a unigram model."""
    model = sentencepiece_model_pb2.ModelProto.FromString(open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb").read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = -len(model.pieces) ** 0.5 + len(piece.piece) if piece.type == 1 else 0
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    docs = odd_docs.unionByName(make_docs(spark, ["The cat sat on the mat.", " led by  spaces "], start=50))
    found = encode_texts(docs, str(tmp_path / "unigram.model")).collect()
    assert len(found) == docs.count() and all(r["same_ids"] and r["round_trip"] for r in found)


@needs_tokenizers
def test_pieces_agree_with_the_model(spark, odd_docs):
    docs = odd_docs.unionByName(make_docs(spark, [" led by  spaces ", "tab\tand\nline", "▁marker <s> </s>", "日本語 \x00 7 77"], start=50))
    found = encode_texts(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    assert len(found) == docs.count()
    assert all(r["same_ids"] for r in found)
    assert all(r["round_trip"] for r in found if "▁" not in r["text"])
    assert [r["ids"] for r in found if r["text"] == ""] == [[], []]


def test_short_benchmark_items_are_found_with_any_words_replaced(spark):
    items, texts = [], []
    for size in range(1, 13):
        words = [f"n{size}term{i}" for i in range(size)]
        items.append((size, " ".join(words)))
        for replaced in combinations(range(size), size // 5):
            texts.append((size, " ".join(["before", *("other" if i in replaced else w for i, w in enumerate(words)), "after"])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap(make_docs(spark, [text for _, text in texts]), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in found) == [(i, size, 1, size) for i, (size, _) in enumerate(texts)]


def test_licences(spark, odd_docs):
    texts = ["Released under the MIT License, MIT license.", "GNU Lesser General Public License", "permit licenses", None,
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files"]
    found = {r["doc_id"]: r for r in licence_scan(make_docs(spark, texts)).collect()}
    assert tuple(found[0])[1:7] == (7, 2, 3, 5, "mit", "mit")
    assert found[1]["base_labels"] == "gpl" and "gpl" in found[1]["labels"].split(",")
    assert tuple(found[2])[2:] == (0, None, None, "", "", 0.0) and found[3]["n_words"] == 0
    assert found[4]["n_base"] == 0 and found[4]["labels"] == "mit" and 0.5 <= found[4]["score"] <= 1
    assert licence_scan(odd_docs).count() == odd_docs.count()
    assert licence_scan(odd_docs.limit(0)).collect() == []


def test_notices_are_labelled_and_mentions_are_not(spark):
    mentions = [f"we talked about {phrase} for a while" for _, _, phrase in NOTICES]
    found = licence_scan(make_docs(spark, [notice for _, notice, _ in NOTICES] + mentions + ["Licensed under CC BY-SA 4.0."])).collect()
    found = {r["doc_id"]: r for r in found}
    for i, (label, _, _) in enumerate(NOTICES):
        notice, mention = found[i], found[i + len(NOTICES)]
        assert set(notice["labels"].split(",")) == {label, *filter(None, notice["base_labels"].split(","))} and notice["score"] > 0.99
        assert mention["labels"] == mention["base_labels"] and mention["score"] < MIN_COVER
    assert found[2 * len(NOTICES)]["labels"] == "cc-by-sa"


def test_licence_phrases_equal_a_plain_search(spark):
    rng = random.Random(11)
    words = ["MIT", "license", "License", "apache", "general", "public", "é", "the"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", "]) for _ in range(rng.randrange(40))) for _ in range(200)]
    found = {r["doc_id"]: r for r in licence_scan(make_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        plain = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        places = [(n, label) for phrase, label in PHRASES.items() for n in range(len(plain)) if plain[n : n + len(phrase.split())] == phrase.split()]
        starts = [n for n, _ in places]
        expected = (len(plain), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(found[i])[1:6] == expected


def test_benchmark_passages_survive_replaced_words(spark, odd_docs):
    item = [f"term{i}" for i in range(30)]
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    half = [*item[:15], *(f"new{i}" for i in range(15))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    docs = make_docs(spark, [f"Before. {' '.join(item).upper()} after", f"a b c {' '.join(changed)}", " ".join(half), "too short", None])
    found = {(r["doc_id"], r["item_id"]): (r["first_word"], r["n_matched"]) for r in benchmark_overlap(docs, benchmark).collect()}
    assert found == {(0, 1): (1, 30), (1, 1): (3, 25), (2, 1): (0, 15), (3, 3): (0, 2)}
    assert benchmark_overlap(odd_docs, benchmark).collect() == []


def test_parts_of_benchmark_items_are_found(spark):
    item = [f"term{i}" for i in range(59)]
    new = [f"new{i}" for i in range(59)]
    texts = [
        ["a", *item[:45], *new],
        [*item[:30], "added", *item[30:]],
        [*item[:20], *item[21:]],
        [*item[:15], *new[15:40], *item[40:]],
        [*new, *item[20:33]],
        [*new, *item[20:32]],
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = benchmark_overlap(make_docs(spark, [" ".join(words) for words in texts]), benchmark).collect()
    assert sorted((r["doc_id"], r["first_word"], r["item_word"], r["n_matched"], r["n_words"]) for r in found) == [
        (0, 1, 0, 45, 45), (1, 0, 0, 30, 30), (1, 31, 30, 29, 29), (2, 0, 0, 20, 20), (2, 20, 21, 38, 38),
        (3, 0, 0, 15, 15), (3, 40, 40, 19, 19), (4, 59, 20, 13, 13),
    ]
    assert all(r["similarity"] == 1 and r["item_share"] == r["n_words"] / 59 for r in found)


def test_languages_weigh_all_evidence(spark):
    # Made-up sentences in the style of two languages; one declaration is wrong.
    english, german = "the cat and the dog went to the house with them", "der hund und die katze gingen in das haus mit ihnen"
    rows = [(i, (english, german)[i % 2] + f" {'abc'[i % 3]}", ("en", "de")[i % 2], ("uk", "de")[i % 2], f"host{i % 2}") for i in range(60)]
    rows += [(100, german, "en", None, None), (101, "1234 !!", "en", None, None), (102, None, None, None, None), (103, "xyz", None, "de", "host1")]
    data = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string")
    model = languages.letter_model(data.where("id < 60").selectExpr("text", "declared AS label"), ("de", "en"))
    found = {r["id"]: r for r in languages.identify_languages(data, model, languages=("de", "en")).collect()}
    assert len(found) == len(rows) and all(found[i]["language"] == ("en", "de")[i % 2] for i in range(60))
    assert found[100]["language"] == "de" and found[103]["language"] == "de"
    assert not found[101]["accepted"] and not found[102]["accepted"] and found[102]["by_text"] is None


def test_texts_in_unknown_languages_are_rejected(spark):
    # Made-up sentences; the foreign ones are declared English and come from an English host.
    known = {"en": "the cat and the dog went to the house with them", "it": "il gatto e il cane sono andati nella casa con loro"}
    foreign = ["кошка и собака пошли в дом вместе с ними", "猫和狗跟他们一起去了那所房子", "wszyscy ludzie rodzą się wolni i równi", "qzx vkjw pqgh xxzv bnmq wwkz jjqp"]
    rows = [(i, f"{known[name]} {'abc'[i % 3]}", name, name) for i, name in enumerate(["en", "it"] * 30)]
    rows += [(100 + i, text, "en", "en") for i, text in enumerate(foreign)] + [(200, "кот", "und", None), (201, None, "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labelled = docs.where("doc_id < 60 OR doc_id >= 200").selectExpr("text", "lang AS label")
    names = languages.known_languages(labelled)
    assert names == ("en", "it")
    found = {r["id"]: r for r in languages.identify_languages(languages.document_evidence(docs), languages.letter_model(labelled, names), languages=names).collect()}
    assert all(found[i]["accepted"] and found[i]["language"] == names[i % 2] for i in range(60))
    assert [i for i in found if i >= 100 and (found[i]["accepted"] or found[i]["by_text"])] == []


def test_attention_finds_the_bad_passage():
    good, bad = " ".join(["quiet words follow each other here"] * 40), "BUY!! NOW!! " * 16
    texts = [good + f" {i}" if i % 2 else good[: 400 + i] + " " + bad + good for i in range(60)] + ["", None, LONG]
    features, offsets = passage_features(pa.array(texts))
    assert len(offsets) == len(texts) + 1 and np.isfinite(features).all()
    labels = np.array([i % 2 for i in range(60)], float)
    model = fit(features[: offsets[40]], offsets[:41], labels[:40])
    score = model.forward(features, offsets)["score"]
    assert ((score[40:60] >= 0.5) == labels[40:60]).all() and ((score >= 0) & (score <= 1)).all()


def test_shuffled_texts_score_lower():
    rng = random.Random(2)
    pairs = [("old", "house"), ("green", "tree"), ("cold", "water"), ("bright", "day"), ("long", "road"), ("small", "bird")]
    texts = []
    for i in range(400):
        words = [w for pair in rng.choices(pairs, k=60) for w in ("the", *pair)]
        if i % 2 == 0:
            rng.shuffle(words)
        texts.append(" ".join(words))
    features, offsets = passage_features(pa.array(texts))
    labels = np.arange(400) % 2
    model = fit(features[: offsets[300]], offsets[:301], labels[:300])
    score = model.forward(features, offsets)["score"][300:]
    assert ((score >= 0.5) == labels[300:]).mean() > 0.95


def test_quality_of_labelled_and_unlabelled_tables(spark, odd_docs, tmp_path):
    texts = [f"a calm text number {i} about rivers and hills" if i % 2 else f"WIN!! ${i} $$$ NOW!!" for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    make_docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = document_quality(spark, str(tmp_path)).collect()
    assert len(rows) == 200 and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert all(r["predicted"] == r["doc_id"] % 2 == (r["score"] >= 0.3) for r in rows if r["held_out"])

    untrained = train(odd_docs, labels.limit(0))
    assert {r["score"] for r in quality_scores(odd_docs, untrained).collect()} == {0.5}
    assert quality_scores(odd_docs.limit(0), untrained).collect() == []


@pytest.mark.parametrize("mark", ["<!--", "<script>", "<", "<a ", "<title>", "<title", "<![CDATA[", "<style", "</script ", "<p"])
def test_pages_without_ends_take_little_time(mark):
    page = "<p>Hello</p>" + mark * (1_000_000 // len(mark))
    start = time.process_time()
    assert plain_text(page).startswith("Hello")
    web_derivatives._title_and_links(page)
    web_derivatives._title_and_links(page + ">")
    assert time.process_time() - start < 5


def test_coded_bodies_and_missing_ids(spark):
    page = b"<p>ab</p><!-- x --><p>cde</p>"
    chunked = b"5\r\n<p>ab\r\n%x;x=1\r\n%s\r\n0\r\n\r\n" % (len(page) - 5, page[5:])
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    bodies = [(b"Transfer-Encoding: chunked\r\n", chunked), (b"Content-Encoding: gzip\r\n", gzip.compress(page)), (b"Content-Encoding: deflate\r\n", zlib.compress(page)),
              (b"Content-Encoding: gzip\r\n", page), (b"Transfer-Encoding: chunked\r\n", page), (b"", page)]
    data = spark.createDataFrame([(i, None, head + coding + b"\r\n" + body) for i, (coding, body) in enumerate(bodies)], "key long, headers map<string,string>, block binary")
    found = derive_records(data).collect()
    assert [r["content"] for r in found if r["warc_type"] == "conversion"] == ["ab\ncde"] * len(bodies)
    assert len({r["record_id"] for r in found}) == len(found) == 2 * len(bodies)


def test_web_derivatives_point_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title></head><body><p>Hello<br>w&ouml;rld</p><script>x()</script><a href='/n'>next</a></body></html>"
    headers = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:ABC"}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + page.encode()
    data = spark.createDataFrame([(1, headers, block), (2, None, None), (3, headers, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89")],
                                 "key long, headers map<string,string>, block binary")
    found = {(r["key"], r["warc_type"]): r for r in as_warc(derive_records(data)).collect()}
    assert set(found) == {(1, "metadata"), (1, "conversion"), (2, "metadata"), (3, "metadata")}
    text, about = found[1, "conversion"], found[1, "metadata"]
    assert text["content"] == "Hello\nwörld\nnext" and text["refers_to"] == about["refers_to"] == "<urn:uuid:1>"
    assert about["headers"]["WARC-Concurrent-To"] == text["record_id"] and text["headers"]["WARC-Date"] == headers["WARC-Date"]
    assert "source-warc-payload-digest: sha1:ABC\r\n" in about["content"] and "title: A & B\r\n" in about["content"]
    length = int(re.search(rb"Content-Length: (\d+)", text["record"])[1])
    assert bytes(text["record"]).split(b"\r\n\r\n", 1)[1] == text["content"].encode() + b"\r\n\r\n" and length == len(text["content"].encode())
