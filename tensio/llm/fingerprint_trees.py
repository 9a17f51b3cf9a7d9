"""Near-duplicate groups of 64-bit SimHash fingerprints, found with BK-trees.

Documents whose fingerprints differ in few bits are linked; a group is all
that links reach. The fingerprints are dealt into shards such that any two
within the radius meet in at least one: the 64 bits are cut into ``radius + 2``
blocks, and each pair of blocks gives a shard key, because two fingerprints
that differ in ``radius`` bits agree on two blocks at least. Every shard builds
a BK-tree (children keyed by their distance to the parent) and follows only
the edges that the radius allows.

A BK-tree node also knows when its whole subtree is one group already. A
fingerprint that has joined that group skips the subtree, so a shard holding
thousands of near copies costs about as much per fingerprint as a small one,
and it yields a spanning set of links instead of all pairs.

Shards are spread by a shuffle instead of being broadcast: their size has no
bound that is known beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensio.llm.batches import free_name, map_slices, texts
from tensio.llm.components import components
from tensio.operators.staging import stage

SEED = 42
# fingerprints of one tree; a tree of this size takes about 50 MB
TREE_CODES = 100_000


def simhash(text: bytes, width: int) -> int:
    """Majority vote per bit over the XXH64 hashes of all ``width``-word shingles; no word: 0.

    Fewer words than ``width`` make one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())],
                      dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``(doc_id, code)``: the SimHash of each text as a signed 64-bit number."""
    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            codes = np.array([simhash(text, width) for text in texts(batch["text"])], np.uint64)
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes.view(np.int64))],
                                              names=["doc_id", "code"])
        return work

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make,
                      "doc_id long, code long")


class Tree:
    """BK-tree over the distinct fingerprints of one shard, with the groups they form."""

    def __init__(self, radius: int):
        self.radius = radius
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []
        self.whole: list[bool] = []  # the subtree belongs to one group
        self.leader: list[int] = []

    def group(self, node: int) -> int:
        leader = self.leader
        while leader[node] != node:
            leader[node] = leader[leader[node]]
            node = leader[node]
        return node

    def add(self, code: int) -> list[int]:
        """Insert ``code``; return one linked fingerprint of each group it joins."""
        new = len(self.codes)
        self.codes.append(code)
        self.children.append({})
        self.whole.append(True)
        self.leader.append(new)
        if not new:
            return []
        links, stack, joined = [], [0], False
        while stack:
            node = stack.pop()
            if joined and self.whole[node] and self.group(node) == self.group(new):
                continue
            distance = (code ^ self.codes[node]).bit_count()
            if distance <= self.radius and self.group(node) != self.group(new):
                self.leader[self.group(node)] = self.group(new)
                links.append(self.codes[node])
                joined = True
            children = self.children[node]
            if len(children) <= 2 * self.radius:
                stack += [child for edge, child in children.items()
                          if abs(edge - distance) <= self.radius]
            else:
                stack += [children[edge] for edge in
                          range(distance - self.radius, distance + self.radius + 1)
                          if edge in children]
        node, path = 0, []
        while True:
            path.append(node)
            distance = (code ^ self.codes[node]).bit_count()
            below = self.children[node].get(distance)
            if below is None:
                self.children[node][distance] = new
                break
            node = below
        for node in reversed(path):
            own = self.group(node)
            self.whole[node] = all(self.whole[child] and self.group(child) == own
                                   for child in self.children[node].values())
        return links


def shard_keys(code: str, radius: int) -> F.Column:
    """Array of the shard keys of a fingerprint column: its bits on each pair of blocks."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    masks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:])]
    keys = []
    for number, (one, other) in enumerate(combinations(masks, 2)):
        mask = one | other
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("pair"),
                             F.col(code).bitwiseAND(F.lit(mask).cast("long")).alias("bits")))
    return F.array(*keys)


def _grow(dealt: DataFrame, radius: int, limit: int | None) -> DataFrame:
    """Links within each shard of ``dealt`` (``pair``, ``bits``, ``part``, ``code``).

    Rows are ``u``, ``v`` and ``codes`` = 0. A shard with more than ``limit``
    fingerprints yields one more row: its ``pair`` and ``bits`` as ``u`` and
    ``v``, and how many fingerprints it has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the rows come sorted by shard, so only one tree is alive at a time
        key, tree, seen = None, None, 0
        waiting = None  # the only fingerprint of a shard so far: most shards have no other
        for batch in batches:
            found: list[tuple[int, int]] = []
            over: list[tuple[int, int, int]] = []
            keys = zip(*[batch[name].to_pylist() for name in ("pair", "bits", "part")])
            for shard, code in zip(keys, batch["code"].to_numpy().view(np.uint64).tolist()):
                if key != shard:
                    if limit and seen > limit:
                        over.append((*key[:2], seen))
                    key, tree, waiting, seen = shard, None, code, 1
                    continue
                seen += 1
                if limit and seen > limit:
                    tree = None
                    continue
                if tree is None:
                    tree = Tree(radius)
                    tree.add(waiting)
                found += [(code, other) for other in tree.add(code)]
            yield _rows(found, over)
        if limit and seen > limit:
            yield _rows([], [(*key[:2], seen)])

    shard = F.xxhash64("pair", "bits", "part")
    ordered = dealt.withColumn("shard", shard).repartition("shard").sortWithinPartitions(
        "shard", "pair", "bits", "part", "code")
    return ordered.drop("shard").mapInArrow(run, "u long, v long, codes long")


def _rows(found: list[tuple[int, int]], over: list[tuple[int, int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    full = np.array(over, np.int64).reshape(-1, 3)
    rows = np.concatenate([np.column_stack([pairs, np.zeros(len(pairs), np.int64)]), full])
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(column)) for column in rows.T],
                                      names=["u", "v", "codes"])


def links(codes: DataFrame, radius: int, limit: int = TREE_CODES) -> DataFrame:
    """Spanning links ``(u, v)`` between distinct fingerprints (column ``code``) within ``radius``.

    No tree holds many more than ``limit`` fingerprints. A larger shard is cut
    into parts, and every two parts share a tree, so no link is lost.
    """
    dealt = codes.select("code", F.explode(shard_keys("code", radius)).alias("key")).select(
        F.col("key.pair").cast("long").alias("pair"), "key.bits", F.lit(0).cast("long").alias("part"), "code")
    found, _ = stage(_grow(dealt, radius, limit), "links")
    near = found.filter("codes = 0").select("u", "v")
    full = found.filter("codes > 0").select(
        F.col("u").alias("pair"), F.col("v").alias("bits"), F.ceil(F.col("codes") * 2 / limit).alias("parts"))
    if full.isEmpty():
        return near
    own = F.pmod(F.xxhash64("code"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != F.col("own"))
    cut = dealt.drop("part").join(full, ["pair", "bits"]).withColumn("own", own).withColumn(
        "other", F.explode(others)).select(
        "pair", "bits", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part"), "code")
    return near.union(_grow(cut, radius, None).select("u", "v"))


def near_groups(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints (see ``simhash``) differ in at
    most ``radius`` bits; ``component_id`` is the smallest document id that
    links reach, the document's own included. A null text counts as empty, and
    all texts without words share the fingerprint zero. Rows with a null id
    are kept; a group of only such rows has a null ``component_id``. Repeated
    ids stay repeated rows. Other columns of ``docs`` are not read, and an empty
    table gives an empty result.
    """
    coded, _ = stage(fingerprints(docs, width), "fingerprints")
    distinct, _ = stage(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = components(links(distinct, radius))
    rooted, _ = stage(distinct.join(roots.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")), "roots")
    # written first, so that the join below reads two plain shuffles, of which Spark splits a large group
    least, _ = stage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "group-ids")
    groups = rooted.select("code", "root").join(least, "root").select("code", "component_id")
    return coded.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one with the smallest id.

    Rows that repeat both id and text count as one document. Rows without an
    id cannot be told apart by it and all stay.
    """
    keep = near_groups(docs, width, radius).filter("doc_id = component_id").select("doc_id").distinct()
    text_hash = free_name(docs, "text_hash")
    kept = docs.join(keep, "doc_id", "left_semi").withColumn(text_hash, F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", text_hash]).drop(text_hash).unionByName(
        docs.filter("doc_id is null"))
