"""The tree, its proofs and found changes equal those of a plain recursive version."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tensio.llm.slot_manifest import folded_root, manifest, row_digest, siblings_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, tree int, node string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes, fanout):
    """Root of ``nodes`` and the siblings that each of them meets on its way up."""
    found = [""] * len(nodes)
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, members = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    found[leaf] += "".join(run[:k] + run[k + 1:])
            above.append(sha("".join(run)))
            members.append(sum(below[start:start + fanout], []))
        nodes, below = above, members
    return nodes[0], found


def slow(rows, fanout):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, sha("".join(map(field, row[:5])))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {name: climb([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names}
    root, upper = climb([trees[name][0] for name in names], fanout)
    return sorted((str(key) if known else "", leaf, trees[name][0], root, sha(own + above))
                  for name, above in zip(names, upper)
                  for (known, key, leaf), own in zip(sorted(groups[name]), trees[name][1]))


@pytest.mark.parametrize("fanout", [2, 8])
def test_like_the_recursive_version(spark, fanout):
    rows = [(i * 7 % 600, f"s{i % 3}", "en" if i % 3 else "dé", i, f"Text {i}", "x", 1, None) for i in range(600)]
    rows += [(1000, None, None, None, None, None, None, None), (1001, "s", "zz", 1, "", None, 2, "n"),
             (None, "s", "en", 1, "no id", None, 2, "n"), (5, "s", "en", 1, "same id", None, 2, "n")]
    rows += [(2000, "s", "fr", 2, "repeated row", None, 2, "n")] * 20
    rows += [(3000 + i, "s", f"l{i}", 2, "alone in its group", None, 2, "n") for i in range(10)]
    docs = spark.createDataFrame(rows, SCHEMA)
    lowered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    seen = docs.withColumn("seen", row_digest("doc_id", "source", "lang", "n_chars", lowered))
    found = manifest(seen, carry=["seen"], fanout=fanout).select(
        "*", siblings_digest().alias("siblings"), folded_root().alias("own"), folded_root("seen").alias("folded")).collect()
    assert sorted(("" if r.doc_id is None else str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings)
                  for r in found) == slow(rows, fanout)
    assert all(r.own == r.root and (r.folded == r.root) == (r.seen == r.leaf) for r in found)
    assert sum(r.folded != r.root for r in found) == 200


def test_empty_and_single(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest(docs).count() == 0
    row = manifest(spark.createDataFrame([(1, "s", "en", 1, "a", None, None, None)], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    with pytest.raises(ValueError):
        manifest(docs, carry=["root"])
