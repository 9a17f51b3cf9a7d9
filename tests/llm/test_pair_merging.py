"""Token ids and decoded texts equal those of the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tensio.llm.pair_merging import Encoder, Merges, decode, digests, encode

# made-up texts: special tokens spelled out, final sigma, new and rare letters, separators, long runs
TEXTS = ["", None, " ", "Hello  world<|endoftext|>x ΑΣ. İ ﬁ", "<|endoftext|><|endoftext|> <|startoftext|", "日本語 😀 it's we'll 12",
         "a\x1cb\x1f c\x85d\xa0e", "é É Ɓ ß ²½", "ab" * 5000 + " tail", "a" * 999, "word " * 4000, "word " * 4000]
SCHEMA = "doc_id long, text string, ids string, n_tokens int"


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_like_the_library(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None)], SCHEMA)
    ids = {r.doc_id: r.ids for r in encode(docs, path).collect()}
    back = {r.doc_id: r.text for r in decode(encode(docs, path), path).collect()}
    told = {r.doc_id: r for r in digests(docs, path).collect()}
    assert len(ids) == len(TEXTS) + 1
    for key, text in [*enumerate(TEXTS), (None, "no id")]:
        wanted = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(wanted, skip_special_tokens=False)
        assert ids[key] == wanted and back[key] == decoded
        assert told[key].n_tokens == len(wanted)
        assert told[key].ids_sha256 == hashlib.sha256(np.array(wanted, "<u4").tobytes()).hexdigest()
        assert told[key].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark, path):
    assert digests(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_every_letter_and_random_words(path):
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read(), remembered=1000)  # forgets between the calls below
    chance = random.Random(5)
    texts = [f"x{chr(c)}x{chr(c)}1{chr(c)}!" for c in range(0x3000)]
    texts += ["".join(chance.choices("abinthe'srevldm 1é\n", k=40)) for _ in range(2000)]
    for part in (texts[::2], texts[1::2], texts[::3]):
        ids, ends = encoder.encode(part)
        wanted = [found.ids for found in library.encode_batch(part, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == wanted


def test_merges_out_of_order_are_refused():
    from tensio.llm.pair_merging import printable_bytes
    ids = {c + end: i for i, (end, c) in enumerate((e, c) for e in ("", "$") for c in printable_bytes())}
    ids |= {"ab": 512, "abc": 513}
    Merges(ids, [("a", "b"), ("ab", "c")], "$")
    with pytest.raises(ValueError):
        Merges(ids, [("ab", "c"), ("a", "b")], "$")
