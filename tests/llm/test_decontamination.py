"""Planted passages are found, also with replaced words; other texts are left alone."""

import math
import random
from itertools import combinations

from tensio.llm.decontamination import AGREE, MASKS, STRETCH, overlaps, remove_overlapping


def test_planted_passages(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    passage = rng.choices(words, k=40)
    changed = [w if i % 9 else "other" for i, w in enumerate(passage)]
    short = rng.choices(words, k=13)

    def around(part):
        return " ".join(rng.choices(words, k=300) + part + rng.choices(words, k=200))

    rows = [(1, around(passage), 0), (2, around([w.upper() for w in changed]), 0), (3, around([]), 0),
            (4, around(passage[:7]), 0), (5, around(short), 0), (6, None, 0), (7, "", 0), (None, around(passage), 0),
            (1, around([]), 0), (8, " ".join(passage), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item long")
    bench = spark.createDataFrame([(10, " ".join(passage)), (11, " ".join(short)), (12, None), (13, "two words")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in overlaps(docs, bench).collect()}
    assert got == {(1, 10), (2, 10), (5, 11), (None, 10), (8, 10)}
    kept = remove_overlapping(docs, bench)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "6", "7"]
    assert kept.columns == docs.columns
    assert overlaps(docs.limit(0), bench).count() == overlaps(docs, bench.limit(0)).count() == 0


def test_masks_cover_every_accepted_replacement():
    masks = [(len(mask), int(mask[::-1], 2)) for mask in MASKS]
    for size in range(7, STRETCH + 1):
        laid = [mask << at for length, mask in masks for at in range(size - length + 1)]
        for places in combinations(range(size), size - math.ceil(AGREE * size)):
            replaced = sum(1 << place for place in places)
            assert any(not mask & replaced for mask in laid), (size, places)


def test_periodic_and_random_replacements(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    passages = [rng.choices(words, k=rng.choice([15, 16, 20, 40])) for _ in range(40)]
    rows = []
    for i, passage in enumerate(passages):
        out = set(range(i % 6, len(passage), 6)) if len(passage) == 40 else rng.sample(range(len(passage)), 3)
        text = ["other" if at in out else word for at, word in enumerate(passage)]
        rows.append((i, " ".join(rng.choices(words, k=50) + text + rng.choices(words, k=50))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in overlaps(docs, bench).collect()} == {(i, i) for i in range(40)}


def test_short_passages_are_found_unchanged(spark):
    docs = spark.createDataFrame([(1, "so One two three ends"), (2, "one two other three"), (3, "a b c d e f"), (4, "a b c x e f"),
                                  (5, "one"), (6, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two three"), (2, "A b c d e f"), (3, "ends"), (4, "")], "item_id long, text string")
    assert {tuple(r) for r in overlaps(docs, bench).collect()} == {(1, 1, 3), (3, 2, 6), (1, 3, 1)}


def test_a_text_of_one_repeated_word(spark):
    docs = spark.createDataFrame([(1, "la " * 100_000), (2, "la " * 9)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "la " * 20), (2, "do " * 20)], "item_id long, text string")
    assert {tuple(r) for r in overlaps(docs, bench).collect()} == {(1, 1, 20)}
