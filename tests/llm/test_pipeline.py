"""The whole corpus pipeline on made-up tables with nulls, repeated rows, clashing columns, and without rows."""

import os
import random

import pytest

import corpus_pipeline
from tensio.llm.piece_encoding import decode

WORDS = [f"{a}{b}{c}" for a in ("ba", "ri", "sto", "mu") for b in ("den", "ver", "ne", "lo") for c in ("", "s", "ta", "ling")]
# names that the stages use for columns of their own
EXTRA = ["code", "score", "ids", "fingerprint", "component_id", "all_spans", "__text_hash", "__held", "predicted"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` string" for c in EXTRA)


@pytest.fixture(scope="module")
def rng():
    return random.Random(12)


def write(spark, folder, documents, labels, benchmark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    full = [(i, t, "en", None, None, *["own"] * len(EXTRA)) for i, t in documents]
    for name, rows, schema in (("documents", full, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def good(rng, n=120):
    return " ".join(rng.choices(WORDS, k=n))


def test_each_stage_takes_effect(spark, tmp_path, rng):
    clean = {i: good(rng) for i in range(200)}
    bad = {1000 + i: " ".join(rng.choices(["$$$", "CLICK!!!", "@@", ">>>", "BUY#1"], k=120)) for i in range(200)}
    passage = good(rng, 30)
    key = "password=abcdef0123456789"  # made up
    odd = [(2000, clean[3]), (2001, clean[3]), (2002, f"{good(rng)} {passage} {good(rng)}"), (2003, f"{clean[5]} {good(rng)} {key}"),
           (2004, None), (2005, ""), (None, good(rng)), (2006, good(rng)), (2007, good(rng, 30000))]
    odd += [odd[-2]] * 3
    folder = write(spark, tmp_path, [*clean.items(), *bad.items(), *odd], [(i, int(i < 1000), None) for i in [*clean, *bad]],
                   [(1, passage), (2, None)])
    found = corpus_pipeline.run(spark, folder)
    texts = {}
    for row in decode(found, corpus_pipeline.piece_model()).collect():
        texts.setdefault(row.doc_id, []).append(row.text)
    assert {i: texts.get(i) for i in clean} == {i: [t] for i, t in clean.items()}
    assert not set(texts) & {*bad, 2000, 2001, 2002}
    assert texts[2003] == [odd[3][1].replace(key, "[assign]")]
    assert texts[None] == [odd[6][1]] and texts[2006] == [odd[7][1]] and texts[2007] == [odd[8][1]]
    assert found.filter("not lossless").count() == 0


def test_stages_keep_the_columns_of_documents(spark, tmp_path, rng):
    rows = [(i, good(rng)) for i in range(20)]
    folder = write(spark, tmp_path, rows, [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.filter(" and ".join(f"`{c}` = 'own'" for c in EXTRA)).count() == 20


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [], [])).count() == 0
