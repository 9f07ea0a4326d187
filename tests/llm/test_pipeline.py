"""A small corpus with a known outcome at each stage. All texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from warehouse_etl.llm.tables import stored

WORDS = {
    "en": "the and of to in that with was for this his they from have which one you were her all she there would their when who will more out said what about".split(),
    "de": "der die und das nicht mit sich auf ist eine auch nach wird bei noch wie einem aber zum haben nur oder sein werden doch kann gegen vom schon wenn durch".split(),
}
ITEM = " ".join(f"question{i}" for i in range(20))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizer files")
def test_each_stage_removes_what_it_should(spark, tmp_path):
    rng = random.Random(1)
    text = lambda lang: " ".join(rng.choices(WORDS[lang], k=80))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, "кошка и собака пошли в дом вместе с ними", None), (101, None, "en"), (102, " \n", "de")]
    rows += [(103, rows[0][1].replace(" ", "\n"), "en"), (104, rows[2][1].upper(), "en")]
    rows += [(105, f"{text('en')} {ITEM} {text('en')}", "en"), (7, text("de"), "de"), (None, text("en"), "en")]
    docs = spark.createDataFrame([(*row, "host", None, "extra") for row in rows], "doc_id long, text string, lang string, source string, n_chars long, chosen_id string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    removed, left = [], spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = lambda rows: sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in rows.select("doc_id").collect())
    for name, stage in corpus_pipeline.STAGES:
        kept = stored(stage(spark, left, str(tmp_path)), "stage")
        assert name == "tokens" or kept.columns == docs.columns
        before, after = ids(left), ids(kept)
        removed.append({i for i in before if before.count(i) > after.count(i)})
        left = kept
    # ids repeat here, so of equally long copies the first row as read stays, not the smallest id
    unknown, copies, near_copies, *others = removed
    assert unknown == {100, 101, 102} and copies in ({0}, {103}) and near_copies in ({2}, {104}) and others == [{105}, set()]
    assert ids(left).count(7) == 2 and -1 in ids(left) and left.where("NOT same_ids OR NOT round_trip").isEmpty()
