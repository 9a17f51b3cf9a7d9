"""Shards over rows with one very common text, one very long text and nulls."""

from collections import defaultdict

from tensio.llm.sharding import shard

SCHEMA = "doc_id long, text string, shard string, size string"


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(i, f"text {i} " * (1 + i % 7), None, None) for i in range(1500)]
    rows += [(2000 + i, "the same words", None, None) for i in range(900)]
    rows += [(None, None, None, None), (5000, "", None, None), (5000, "", None, None)]
    found = shard(spark.createDataFrame(rows, SCHEMA), 6).collect()
    assert len(found) == len(rows)
    size, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
    assert sorted(size) == list(range(6))
    assert max(size.values()) < 1.06 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(p) > 1 for p in places.values()) <= 3  # the common text, and edges


def test_no_documents(spark):
    assert shard(spark.createDataFrame([], SCHEMA)).count() == 0
