"""Encoded texts decode to themselves; without dropout the pieces are those of the tokenizer library."""

import os
import weakref

import numpy as np
import pytest
import sentencepiece

from tensio.llm.piece_encoding import (Encoder, Merger, Vocabulary, _encoder, decode, encode, merge_long, merge_short,
                                       skip_draws)

TEXTS = ["", " ", "  two  spaces ", "tab\tline\n", "日本語 😀", "▁mark▁ ", "a" * 3000, "word " * 4000, None, "Plain text here."]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip(spark, path):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "x", 1)], "doc_id long, text string, ids int")
    found = encode(docs, path, dropout=0.3)
    assert found.filter("lossless").count() == len(TEXTS) + 1
    back = {r.doc_id: r.text for r in decode(found, path).collect()}
    assert back == {**{i: t or "" for i, t in enumerate(TEXTS)}, None: "x"}
    assert encode(docs.limit(0), path).count() == 0


def test_pieces(path):
    with open(path, "rb") as file:
        model = file.read()
    vocabulary, library = Vocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    text = "The quick brown foxes, étonnamment, jumped over internationalisation."
    assert Encoder(vocabulary, 0.0, 1, 1).encode(text).tolist() == library.encode(text)
    varied = {tuple(Encoder(vocabulary, 0.3, seed, 1).encode(text)) for seed in range(8)}
    assert len(varied) == 8
    for word in text.split():
        for limit in (0, 20000):
            assert merge_short(word, vocabulary.ranks, limit, 12345) == merge_long(word, vocabulary.ranks, limit, 12345)


def test_every_use_of_a_word_is_cut_anew(path):
    with open(path, "rb") as file:
        encoder = Encoder(Vocabulary(file.read()), 0.1, 1)
    for word in ("international", "internationalisation", "internationalisation" * 5):
        ids = [encoder.encode(word, salt).tolist() for salt in range(300)]
        assert len(set(map(tuple, ids))) > 10
        # what is remembered does not change the result
        forgetful = Encoder(encoder.vocabulary, 0.1, 1, 1)
        assert ids == [forgetful.encode(word, salt).tolist() for salt in range(300)]
    whole = encoder.vocabulary.ids["▁international"]
    repeated = encoder.encode("international " * 300).tolist()
    assert 100 < repeated.count(whole) < 300 and len(set(repeated)) > 10


def test_what_a_task_remembers_ends_with_it(path):
    with open(path, "rb") as file:
        kept = _encoder(file.read(), 0.1, 1)
    task = kept.fresh()
    assert task.merger is kept.merger
    ids = task.encode("international words").tolist()
    assert task.numbers and not kept.numbers and not kept.outcomes.word
    remembered = weakref.ref(task.outcomes)
    del task
    assert remembered() is None
    assert kept.fresh().encode("international words").tolist() == ids


def test_draws_have_the_chance_asked_for():
    for chance in (0.1, 0.5, 0.75):
        bits = np.unpackbits(skip_draws(chance, 7, 0, 20000).view(np.uint8))
        assert abs(bits.mean() - chance) < 0.003


def test_words_merged_side_by_side(path):
    with open(path, "rb") as file:
        vocabulary = Vocabulary(file.read())
    chance = np.random.default_rng(4)
    words = ["".join(chance.choice(list("▁aeinrstlé.ŝ😀"), chance.integers(1, 21))) for _ in range(800)] + ["▁international"] * 50
    limits, draws = chance.integers(0, 40, len(words)), chance.integers(0, 1 << 40, len(words), np.uint64)
    codes = np.array([ord(c) for word in words for c in word], np.uint32)
    ids, sizes, numbers = Merger(vocabulary).merge(codes, np.array([len(w) for w in words]), limits, draws)
    for word, own, number, limit, draw in zip(words, np.split(ids, np.cumsum(sizes)), numbers, limits.tolist(), draws.tolist()):
        parts, considered = merge_short(word, vocabulary.ranks, limit, draw)
        wanted = [i for p in parts for i in ([vocabulary.ids[p]] if p in vocabulary.ids else vocabulary.bytes_of(p))]
        assert (own.tolist(), number) == (wanted, considered)
