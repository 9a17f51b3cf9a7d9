"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tensio.llm import pair_bounds
from tensio.llm.pair_bounds import Unit, best_in_block, search

SCHEMA = "doc_id long, text string, score string, rank int"


def terms(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)


def slow(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text, *_ in docs]
    held, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in asked.items():
        scored = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * held // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in own if c[t])
            if score > 0:
                scored.append((-score, doc is not None, doc or 0))
        out += [(str(item), rank, doc if known else None, -score) for rank, (score, known, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("k", [1, 10])
def test_like_scoring_everything(spark, monkeypatch, k):
    monkeypatch.setattr(pair_bounds, "GROUP_TERMS", 60)  # several groups of queries
    chance = random.Random(3)
    words = [f"w{i}" for i in range(80)] + ["Ünïcode", "日本", "the", "THE", "the"]
    odds = [1 / (i + 1) for i in range(len(words) - 3)] + [3, 3, 3]
    docs = [(i, " ".join(chance.choices(words, odds, k=chance.choice([3, 20, 60, 400]))), "x", 0) for i in range(1500)]
    docs += [(5000 + i, "w1 w2-w3", None, None) for i in range(300)] + [(7000, "w70 w71 w72", None, None)] * 12
    docs += [(8000, None, None, None), (8001, "", None, None), (8002, " .,", None, None), (None, "w79 w78", None, None)]
    items = [(i, " ".join(chance.choices(words, k=chance.choice([1, 2, 7, 30])))) for i in range(25)]
    items += [(3, "W3 another row of the same item"), (None, "w78 w79"), (90, None), (91, ""), (92, "unheard words"), (93, "w70 w71 w72")]
    found = search(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted([(str(r.item_id), r["rank"], r.doc_id, r.score) for r in found.collect()], key=str) == slow(docs, items, k)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id string, text string")
    assert search(docs, items).count() == 0
    assert search(docs, spark.createDataFrame([("a", "some words")], items.schema)).count() == 0
    assert search(spark.createDataFrame([(1, "some words", None, None)], SCHEMA), items).count() == 0


def test_bounds_skip_documents_that_only_hold_one_of_two_terms():
    import numpy as np
    one, other, both = np.array([0, 1, 2]), np.array([2, 3]), np.array([2])
    unit = Unit([(one, np.array([5, 5, 5])), (other, np.array([4, 6]))], [5, 6], both, 9)
    assert unit.candidates(0, 10) == []
    assert [c.tolist() for c in unit.candidates(0, 7)] == [[2]]
    assert len(unit.candidates(2, 7)) == 2
    assert [x.tolist() for x in best_in_block([unit], 4, 6)] == [[2, 3], [9, 6]]
