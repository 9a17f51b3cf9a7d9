"""Find benchmark passages in documents, also when some of their words were replaced.

Spaced seeds are windows of words of which fixed masks look at some positions
only; a replaced word under a gap does not matter. Both sides are hashed under
every mask. A bit table of the benchmark's hashes, of fixed size, lets each
task drop the windows that occur in no passage. What remains is joined on the
hash, and each match is verified: the two texts are laid side by side as the
hit says, and a stretch of ``STRETCH`` words must agree in most places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensio.llm.batches import free_name, slices
from tensio.llm.words import mix, word_hashes
from tensio.operators.staging import stage

# 1: the word counts, 0: any word fits. However the replaced words lie that ``AGREE``
# allows in ``STRETCH`` words, or in a shorter passage from 7 words up, some mask misses them all.
MASKS = ("111111", "1011111", "1101111", "1110111", "1111011", "1111101", "10011111", "10101111", "10110111",
         "10111011", "10111101", "11001111", "11010111", "11011011", "11011101", "11100111", "11101011", "11101101",
         "11110011", "11110101", "11111001", "111100011", "111100101", "111101001")
SPAN, SHORTEST = max(map(len, MASKS)), min(map(len, MASKS))
STRETCH = 16
AGREE = 0.75
TABLE_BITS = 26


def window_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the masked window that starts at each word."""
    size = len(words) - len(mask) + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(size, int(mask, 2), np.uint64)
    for at, used in enumerate(mask):
        if used == "1":
            out *= np.uint64(0x9E3779B97F4A7C15)
            out += words[at:at + size]
    return mix(out)


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the table that stand for a hash."""
    shift = np.uint64(64 - TABLE_BITS)
    return hashes >> shift, (hashes * np.uint64(0x9E3779B97F4A7C15)) >> shift


def _passages(benchmark: DataFrame) -> DataFrame:
    """``item_id``, word hashes and window hashes of every passage.

    A passage shorter than all masks is one window, in which every word counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, _, bounds = word_hashes(part["text"])
                tokens, hits = [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    own = words[a:b]
                    tokens.append(own.view(np.int64).tolist())
                    hits.append([{"hash": int(h), "at": i} for mask in MASKS
                                 for i, h in enumerate(window_hashes(own, mask).view(np.int64).tolist())]
                                if len(own) >= SHORTEST else [{"hash": int(h), "at": 0} for h in window_hashes(
                                    own, "1" * len(own)).view(np.int64)] if len(own) else [])
                yield pa.RecordBatch.from_arrays(
                    [part["item_id"], pa.array(tokens, pa.list_(pa.int64())),
                     pa.array(hits, pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())])))],
                    names=["item_id", "passage", "hits"])

    return benchmark.select(F.col("item_id").cast("long"), "text").distinct().mapInArrow(
        run, "item_id long, passage array<long>, hits array<struct<hash: long, at: int>>").withColumn(
        "item", F.monotonically_increasing_id())


def _bit_table(passages: DataFrame) -> np.ndarray:
    """Bits of all window hashes; its size does not depend on the benchmark's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(np.concatenate(_places(batch["hash"].to_numpy().view(np.uint64))))
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(5)).astype(np.int64)), pa.array(
                np.int64(1) << (places & np.uint64(31)).astype(np.int64))], names=["cell", "bits"])

    cells = passages.select(F.explode("hits.hash").alias("hash")).mapInArrow(
        run, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits"))
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    for row in cells.toLocalIterator():
        table[row.cell] = row.bits
    return table


def _marked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the table's bit is set at each place. The table stays packed: every Python worker holds one."""
    return (table[places >> np.uint64(5)] >> (places & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


def _regions(docs: DataFrame, table: np.ndarray, masks: tuple[str, ...]) -> DataFrame:
    """Stretches of documents around windows that the benchmark may have."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = shared.value
        for batch in batches:
            for part in slices(batch):
                words, _, bounds = word_hashes(part["text"])
                starts, hashes = [], []
                for mask in masks:
                    own = window_hashes(words, mask)
                    one, other = _places(own)
                    found = np.flatnonzero(_marked(present, one))
                    found = found[_marked(present, other[found])]
                    # a window must end in the document where it starts
                    last = bounds[np.searchsorted(bounds, found, side="right")]
                    found = found[found + len(mask) <= last]
                    starts.append(found)
                    hashes.append(own[found].view(np.int64))
                at, hashed = np.concatenate(starts), np.concatenate(hashes)
                order = np.argsort(at, kind="stable")
                at, hashed = at[order], hashed[order]
                rows = np.searchsorted(bounds, at, side="right") - 1
                new = np.flatnonzero((np.diff(rows) > 0) | (np.diff(at) > SPAN + STRETCH)) + 1
                ids, tokens, hits = part["doc_id"].to_pylist(), [], []
                owners = []
                for a, b in zip([0, *new.tolist()], [*new.tolist(), len(at)]):
                    if a == b:
                        continue
                    row = int(rows[a])
                    begin = max(int(bounds[row]), int(at[a]) - STRETCH)
                    end = min(int(bounds[row + 1]), int(at[b - 1]) + SPAN + STRETCH)
                    owners.append(ids[row])
                    tokens.append(words[begin:end].view(np.int64).tolist())
                    hits.append([{"hash": h, "at": int(i) - begin} for h, i in zip(hashed[a:b].tolist(), at[a:b])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners, pa.int64()), pa.array(tokens, pa.list_(pa.int64())),
                     pa.array(hits, pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())])))],
                    names=["doc_id", "region", "hits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, region array<long>, hits array<struct<hash: long, at: int>>").withColumn(
        "place", F.monotonically_increasing_id())


def agreement(region: np.ndarray, passage: np.ndarray, offset: int) -> tuple[int, int]:
    """Most equal words in a stretch, and equal words in all, with the passage laid ``offset`` words in.

    A passage shorter than ``STRETCH`` words has to lie in the region whole.
    """
    begin, end = max(0, offset), min(len(region), offset + len(passage))
    size = min(STRETCH, len(passage))
    if end - begin < size or not size:
        return 0, 0
    equal = np.concatenate([[0], np.cumsum(region[begin:end] == passage[begin - offset:end - offset])])
    return int((equal[size:] - equal[:-size]).max()), int(equal[-1])


def overlaps(docs: DataFrame, benchmark: DataFrame, agree: float = AGREE) -> DataFrame:
    """One row for each document and benchmark passage it holds: ``doc_id``, ``item_id``, ``equal_words``.

    A document holds a passage if some ``STRETCH`` words in a row (or the whole
    passage, if shorter) agree in at least the share ``agree`` of places;
    A-Z count as a-z. Any such stretch is found if ``agree`` is ``AGREE`` or more,
    except that passages of 6 words or fewer are found only unchanged. Null
    and empty texts hold nothing. Rows with a null id are reported under null;
    repeated rows count once. Other columns are not read.
    """
    passages, _ = stage(_passages(benchmark), "passages")
    size = F.size("passage")
    # a few lengths at most
    short = [row[0] for row in passages.filter(size.between(1, SHORTEST - 1)).select(size).distinct().collect()]
    regions, _ = stage(_regions(docs, _bit_table(passages), (*MASKS, *["1" * n for n in sorted(short)])), "regions")

    def hits(df: DataFrame, key: str, at: str, *others: Column) -> DataFrame:
        return df.select(key, *others, F.explode("hits").alias("h")).select(
            "*", F.col("h.hash").alias("hash"), F.col("h.at").alias(at)).drop("h")

    laid = hits(regions, "place", "own_at").join(hits(passages, "item", "item_at", size.alias("size")), "hash").select(
        "place", "item", "size", (F.col("own_at") - F.col("item_at")).alias("offset")).distinct()
    # of the region only the words beside the passage go on: a text that repeats a word has very many offsets
    begin = F.greatest("offset", F.lit(0))
    beside = F.slice("region", begin + 1, F.greatest(F.col("offset") + F.col("size") - begin, F.lit(0)))
    pairs = laid.join(regions.drop("hits"), "place").select(
        "doc_id", "item", F.least("offset", F.lit(0)).alias("offset"), beside.alias("region")).join(
        passages.drop("hits"), "item").select("doc_id", "item_id", "offset", "region", "passage")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                equal = []
                for region, passage, offset in zip(part["region"], part["passage"], part["offset"].to_pylist()):
                    passage = passage.values.to_numpy()
                    best, total = agreement(region.values.to_numpy(), passage, offset)
                    good = best and best >= agree * min(STRETCH, len(passage))
                    equal.append(total if good else 0)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["item_id"], pa.array(equal, pa.int64())],
                                                 names=["doc_id", "item_id", "equal_words"])

    return pairs.mapInArrow(verify, "doc_id long, item_id long, equal_words long").filter(
        "equal_words > 0").groupBy("doc_id", "item_id").agg(F.max("equal_words").alias("equal_words"))


def remove_overlapping(docs: DataFrame, benchmark: DataFrame, agree: float = AGREE) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage (see ``overlaps``).

    Rows are told apart by the hash of their text, so null and repeated ids do
    not matter.
    """
    text_hash, held = F.xxhash64("text"), free_name(docs, "held")
    found = overlaps(docs.select(text_hash.alias("doc_id"), "text"), benchmark, agree)
    return docs.join(found.select(F.col("doc_id").alias(held)).distinct(), text_hash == F.col(held), "left_anti")
