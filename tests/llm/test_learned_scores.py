"""Quality, toxicity and language model on made-up texts."""

import math
import os
import random
import re
from collections import Counter

import pytest

from tensio.llm import quality, toxicity, word_lattice

WORDS = ["river", "stone", "garden", "morning", "letter", "window", "paper", "summer", "bridge", "market"]
ODD = [(9001, None), (9002, ""), (None, "river stone"), (9003, "stone " * 20000)]


def sentence(rng, n=60):
    return " ".join(rng.choices(WORDS, k=n))


def test_quality_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng) if i % 2 else sentence(rng).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    train = spark.createDataFrame(rows[:140], "doc_id long, text string, quality int")
    model = quality.fit(train)
    rest = spark.createDataFrame([r[:2] for r in rows[140:]] + ODD, "doc_id long, text string")
    got = {r.doc_id: r.score for r in quality.score(rest, model).collect()}
    assert len(got) == 64 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == bool(label) for i, _, label in rows[140:])
    assert quality.score(rest, quality.fit(train.limit(0))).filter("score = 0.5").count() == 64
    assert quality.keep_good(rest, model).columns == ["doc_id", "text"]


def test_dictionary_holds_a_passage_of_every_text_from_all_places():
    texts = [b"".join(b"<%04d:%02d>" % (i, part) for part in range(50)) for i in range(3000)]
    found = re.findall(rb"<(\d{4}):(\d\d)>", quality.dictionary(texts))
    assert {int(i) for i, _ in found} == set(range(3000))
    assert {int(part) for _, part in found} == set(range(50))


def test_every_piece_of_the_vocabulary_has_a_weight():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        weights = word_lattice.initial_weights(file.read())
    assert {"information", "development", "relationship"} <= set(weights)


def test_quality_of_texts_that_go_bad_late(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 12000) + (sentence(rng, 12000) if i % 2 else "#$ %& " * 12000), i % 2) for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs)).collect()}
    assert all((got[i] >= 0.5) == bool(label) for i, _, label in rows)


def test_disguised_insults_are_restored(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 30) + (" idiot " if i % 2 else " ") + sentence(rng, 5), i % 2) for i in range(240)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    forms = ["1d10t", "i-d-i-o-t", "i d i o t", "idiooot", "IDIOT!!", "iddiot", "i,d,i,o,t", "i;d:i'o,t",
             "i" + "d" * 80 + "iot", "i  d\ti\no t", "y o u i d i o t", "i d i o t y o u"]
    tests = [(i, f"river {form} stone") for i, form in enumerate(forms)] + [(50, sentence(rng)), (51, "1234 5678"), *ODD]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [f for i, f in enumerate(forms) if got[i] < 0.7] == []
    assert all(got[i] < 0.3 for i in got if i is None or i >= 50)


def all_segmentations(word, chances):
    if not word:
        return 1.0
    return sum(chances.get(word[:n], 0.0) * all_segmentations(word[n:], chances) for n in range(1, len(word) + 1))


def test_lattice_sums_all_segmentations():
    pieces = {"a": 0.2, "b": 0.1, "ab": 0.15, "aba": 0.05, "ba": 0.1, word_lattice.END: 0.2}
    lattice = word_lattice.Lattice({p: math.log(c) for p, c in pieces.items()})
    for word in ("a", "ab", "ababa", "bbaab"):
        assert math.exp(lattice.log_chance(word)) == pytest.approx(0.2 * all_segmentations(word, pieces), rel=1e-3)
    assert lattice.log_chance("ab" * 3000) > -math.inf
    for word in ("abab", "ab" * 3000, "abé" * 500):
        # every character lies in one piece, or is spelt
        uses = Counter()
        lattice.uses(word, uses)
        covered = sum(n * len(piece) for piece, n in uses.items() if piece != word_lattice.END)
        assert covered == pytest.approx(sum(c in "ab" for c in word), rel=1e-3) and uses[word_lattice.END] == 1


def test_word_model_counts(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    rows = [(i, sentence(rng, 40), i % 5 == 0) for i in range(50)] + [(60, "unseen River", True), (61, None, True), (61, None, None)]
    got = word_lattice.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    counts = Counter(w for _, t, held in rows if not held for w in [*(t or "").lower().split(), "\n"])
    tokens, types = sum(counts.values()), len(counts)
    texts = {i: [*(t or "").lower().split(), "\n"] for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id]
        want = sum(math.log10((counts[w] + 1) / (tokens + types + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), tokens)
        assert r.base_score == pytest.approx(want) and r.score < 0


def test_every_labelled_text_is_learned_from(spark):
    # the insults are made up; each is in 4 of 26000 texts, a tenth of them toxic
    rows = spark.range(26000).selectExpr(
        "id as doc_id", "concat('river stone ', if(id % 10 = 1, concat('zorgel', char(97 + id div 40 % 26), char(97 + id div 1040)), "
        "'garden')) as text", "cast(id % 10 = 1 as int) as toxic")
    telling = toxicity.fit(rows).telling
    assert sum(len(name) == 8 and name.startswith("zorgel") for name in telling) == 26000 // 40


def test_labels_of_any_number_are_joined_without_a_broadcast(spark):
    words = spark.createDataFrame([(1, "a b", ""), (2, "c", "")], "doc_id long, tokens string, runs string")
    labels = spark.createDataFrame([(2, 1), (3, 0)], "doc_id long, toxic int")
    joined = toxicity.with_labels(words, labels)
    assert [tuple(row) for row in joined.collect()] == [(2, "c", "", 1)]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_forgetting_tokens_changes_no_score(monkeypatch):
    # insults and their disguises are made up for the test
    model = toxicity.Model({"idiot": 4.0, "mora*": 3.0}, {"^^i": -1.0, "^id": -1.0, "idi": -1.0, "dio": -1.0, "iot": -1.0})
    texts = ["a plain text", "you i-d-1-0-t, moral", "a text, idiot!", "you plain idiot"] * 2
    reader = toxicity.Reader(model)
    remembered = [reader.features(text) for text in texts]
    assert [found[1] for found in remembered[:4]] == [0.0, 4.0, 4.0, 4.0]
    monkeypatch.setattr(toxicity, "CACHE", 2)
    reader = toxicity.Reader(model)
    assert [reader.features(text) for text in texts] == remembered
