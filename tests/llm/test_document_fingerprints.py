"""Fingerprints of made-up texts, and the search against comparing all pairs."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tensio.llm.document_fingerprints import _FACTORS, likeness, near_counts, simhashes, with_codes
from tensio.llm.words import mix, word_hashes


def test_words_split_alike_wherever_they_stand():
    texts = ["One two", None, "", "two", "x\x0btwo\n", "é two"]
    hashes, lengths, bounds = word_hashes(pa.array(texts))
    assert bounds.tolist() == [0, 2, 2, 2, 3, 5, 7]
    assert len({hashes[i] for i in (1, 2, 4, 6)}) == 1
    assert lengths.tolist() == [3, 3, 3, 1, 3, 2, 3]
    assert (word_hashes(pa.array(texts).slice(3))[0] == hashes[2:]).all()


def test_hashing_takes_little_more_memory_than_the_text():
    texts = [f"word{i % 977} " * 100_000 for i in range(8)] + ["x" * 300_000 + " two"]
    column = pa.array(texts)
    tracemalloc.start()
    hashes, lengths, bounds = word_hashes(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * column.nbytes
    # parts of the text end between words, so each word gets the hash that it has alone
    alone = word_hashes(pa.array([text.split()[0] for text in texts] + ["two"]))[0]
    assert (hashes[bounds[:-1]] == alone[:-1]).all() and hashes[-1] == alone[-1]
    assert all(len(set(hashes[a:b])) == 1 for a, b in zip(bounds[:-2], bounds[1:-1]))


def test_likeness_follows_shared_text(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    one, other = (" ".join(rng.choices(words, k=600)) for _ in range(2))
    half = " ".join(one.split()[:300] + other.split()[300:])
    rows = [(i, one, text, 9) for i, text in enumerate([one, half, other, "", None])]
    coded = with_codes(spark.createDataFrame(rows, "doc_id long, a string, b string, high long"), {"a": "x", "b": "y"})
    assert coded.columns == ["doc_id", "high", "x", "y"]
    got = [r[0] for r in coded.orderBy("doc_id").select(likeness(F.col("x"), F.col("y"))).collect()]
    assert got[0] == 1.0 and 0.25 < got[1] < 0.75 and got[2] < 0.3
    assert coded.filter("doc_id > 2 and y.high = 0 and y.low = 0").count() == 2
    assert with_codes(coded.limit(0).select("doc_id", F.lit("").alias("t")), {"t": "x"}).count() == 0


def test_search_counts_what_all_pairs_give(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(128) for _ in range(8)]
    codes = list({c ^ sum({1 << rng.randrange(128) for _ in range(rng.randint(0, 5))}) for c in centres for _ in range(25)})
    signed = [tuple((part & (1 << 64) - 1) - ((part >> 63 & 1) << 64) for part in (c >> 64, c)) for c in codes]
    table = spark.createDataFrame(signed, "high long, low long")
    asked = spark.createDataFrame(signed[::3], "high long, low long")
    want = {key: sum(0 < (code ^ c).bit_count() <= 6 for c in codes) for code, key in list(zip(codes, signed))[::3]}
    assert sum(n > 0 for n in want.values()) > 20
    for part_codes in (100_000, 4):  # with 4, most fronts are cut into parts
        got = {(r.high, r.low): r.near for r in near_counts(table, asked, part_codes=part_codes).collect()}
        assert got == {key: n for key, n in want.items() if n}


def test_fingerprint_like_votes_counted_one_by_one():
    rng = random.Random(3)
    for text in ["a bb ccc dd e", "one", "", "x x x x", " ".join(rng.choices(["to", "be", "or", "not"], k=200))]:
        words, lengths, _ = word_hashes(pa.array([text]))
        run = min(3, len(words))
        votes, total = [0] * 128, 0
        for first in range(len(words) - run + 1 if run else 0):
            term = int(words[first])
            for k in range(1, run):
                term = (term * 0x9E3779B97F4A7C15 + int(words[first + k])) % 2**64
            weight = int(lengths[first:first + run].sum())
            total += weight
            for half, factor in enumerate(_FACTORS):
                digest = int(mix(np.array([term], np.uint64), int(factor))[0])
                for bit in range(64):
                    votes[64 * half + bit] += weight * (digest >> bit & 1)
        want = [sum(1 << bit for bit in range(64) if 2 * votes[64 * half + bit] > total) for half in (0, 1)]
        assert simhashes(pa.array([text]))[0].tolist() == want
