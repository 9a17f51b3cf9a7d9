"""Near-duplicate groups against a brute-force version over small and odd rows."""

import random

import pytest
import xxhash

from tensio.llm.components import components
from tensio.llm.fingerprint_trees import Tree, keep_one, links, near_groups, simhash

SCHEMA = "doc_id long, text string, root string, code long"


def slow_simhash(text, width=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(codes, radius):
    """Smallest index reachable from each index."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= radius:
                old, new = sorted((group[i], group[j]))[::-1]
                group = [new if g == old else g for g in group]
    return group


def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=250)) for _ in range(12)]
    out = list(base)
    for text in base[:5]:
        for _ in range(12):
            part = text.split()
            for _ in range(rng.randint(0, 3)):
                part[rng.randrange(len(part))] = rng.choice(words)
            out.append(" ".join(part))
    out += ["", None, " \t\n", "one", "ONE", "one two", " x", base[0].upper(), "long " * 5000]
    rng.shuffle(out)
    return [(i, t, "clash", 1) for i, t in enumerate(out)]


def test_groups_match_brute_force(spark):
    data = rows()
    codes = [slow_simhash(t) for _, t, _, _ in data]
    assert [simhash((t or "").encode(), 4) for _, t, _, _ in data] == codes
    want = slow_groups(codes, 4)
    got = {r.doc_id: r for r in near_groups(spark.createDataFrame(data, SCHEMA)).collect()}
    assert len(got) == len(data)
    for i, code in enumerate(codes):
        assert (got[i].fingerprint, got[i].component_id) == (f"{code:016x}", want[i])
    kept = keep_one(spark.createDataFrame(data, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert kept.columns == ["doc_id", "text", "root", "code"]


@pytest.mark.parametrize("spread", [2, 5, 9])
def test_tree_joins_the_groups_that_all_pairs_join(spread):
    rng = random.Random(spread)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = list({c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, spread))})
                  for c in centres for _ in range(60)})
    tree, links = Tree(4), []
    for code in codes:
        links += [(code, other) for other in tree.add(code)]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    want = slow_groups(codes, 4)
    assert len(links) == len(codes) - len(set(want))
    assert len({tree.group(i) for i in range(len(codes))}) == len(set(want))


@pytest.mark.parametrize("limit", [12, 100_000])
def test_large_shards_are_cut_without_losing_links(spark, limit):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(3)]
    codes = sorted({c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 6))}) for c in centres for _ in range(50)})
    signed = [c - (c >> 63 << 64) for c in codes]
    found = links(spark.createDataFrame([(c,) for c in signed], "code long"), 4, limit).collect()
    assert all(((r.u ^ r.v) & 2**64 - 1).bit_count() <= 4 for r in found)
    group = {c: c for c in signed}
    for r in found:
        old, new = group[r.u], group[r.v]
        group = {c: new if g == old else g for c, g in group.items()}
    want = slow_groups(codes, 4)
    assert len(set(zip(want, group.values()))) == len(set(want)) == len(set(group.values()))


def test_repeated_rows_null_ids_and_empty_table(spark):
    data = [(1, "a b", None, None)] * 3 + [(None, "a b", None, None), (None, "z z y", None, None)]
    got = near_groups(spark.createDataFrame(data, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.component_id) == [
        (0, 1), (1, 1), (1, 1), (1, 1)]
    assert keep_one(spark.createDataFrame(data, SCHEMA)).count() == 3
    assert near_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
