"""Ranked lexical search: the best documents for each query, with bounds on pairs of terms.

Documents are indexed in blocks. A block holds, for every term of the queries, the
documents with that term and their impacts (what the term adds to the score).
Terms that queries use together are also indexed in pairs: the documents that
hold both, and the largest impact that the two have together in one document.

Two terms seldom reach their largest impacts in the same document, so the sum of
pair maxima bounds a score more tightly than the sum of term maxima. A search
skips blocks, lists and documents whose bound stays below the k-th best score
found so far. What it skips can't be among the best, so the result is exact.

Only the best ``k`` of each task are shuffled. Queries are searched in groups with a
bounded number of terms, so what is sent to every task stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensio.llm.batches import slices
from tensio.llm.words import word_hashes
from tensio.operators.staging import stage, unstage

# terms of all queries that are searched at once, about
GROUP_TERMS = 1 << 18
# documents and bytes of text in a block of the index
BLOCK_ROWS = 1 << 11
BLOCK_BYTES = 4 << 20
# terms are runs of ASCII letters and digits and of all other characters
OUTSIDE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# stands for a null id: it comes before all others
NO_ID = -(1 << 63)

POSTINGS = "docs array<long>, lengths array<long>, terms array<int>, ends array<int>, places array<int>, counts array<long>"
INDEX = ("docs array<long>, terms array<int>, ends array<int>, places array<int>, impacts array<long>, peaks array<long>, "
         "pairs array<int>, pair_ends array<int>, pair_places array<int>, pair_peaks array<long>")


def _row(schema: str, **columns: np.ndarray) -> pa.RecordBatch:
    """A batch of one row whose columns are arrays."""
    kinds = {part.split()[0]: pa.int64() if "long" in part else pa.int32() for part in schema.split(", ")}
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(columns[name])], pa.int32()), pa.array(columns[name], kind))
         for name, kind in kinds.items()], names=list(kinds))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i].values.to_numpy() for name in batch.schema.names}


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of documents with the places and counts of the terms whose hashes are in ``vocabulary`` (ascending)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, BLOCK_ROWS, BLOCK_BYTES):
                hashes, _, bounds = word_hashes(part["text"], OUTSIDE)
                term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = np.flatnonzero(known[term] == hashes)
                place = np.searchsorted(bounds, hit, side="right") - 1
                keys, counts = np.unique(term[hit] * part.num_rows + place, return_counts=True)
                terms, sizes = np.unique(keys // part.num_rows, return_counts=True)
                yield _row(POSTINGS, docs=part["doc_id"].fill_null(NO_ID).to_numpy(), lengths=np.diff(bounds), terms=terms,
                           ends=_ends(sizes), places=keys % part.num_rows, counts=counts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, POSTINGS)


def weights(blocks: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """The weight of each of ``size`` terms, the documents with a term, and all their terms."""
    held, total = blocks.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    sizes = F.transform("terms", lambda term, i: F.struct(term.alias("term"), (F.get("ends", i + 1) - F.get("ends", i)).alias("n")))
    found = blocks.select(F.explode(sizes).alias("x")).groupBy("x.term").agg(F.sum("x.n").alias("df")).collect()
    weight = np.zeros(size, np.int64)
    for term, df in found:
        weight[term] = math.floor(1000 * math.log((2 * held + 2) / (2 * df + 1)))
    return weight, held, total


def index(blocks: DataFrame, weight: np.ndarray, held: int, total: int, pairs: list[tuple[int, int]]) -> DataFrame:
    """The blocks with impacts instead of counts, and with the joint lists of ``pairs`` of terms."""
    shared = blocks.sparkSession.sparkContext.broadcast((weight, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, pairs = shared.value
        for block in _rows(batches):
            terms, ends, places = block["terms"], block["ends"], block["places"]
            norm = 10 + 90 * block["lengths"] * held // max(1, total)
            counts = block["counts"]
            impacts = np.repeat(weight[terms], np.diff(ends)) * (10**9 * counts // (1000 * counts + 8 * norm[places]))
            at = {term: i for i, term in enumerate(terms.tolist())}
            joint, peaks = [], []
            for number, (one, other) in enumerate(pairs):
                if one in at and other in at:
                    a, b = (slice(ends[at[t]], ends[at[t] + 1]) for t in (one, other))
                    both, in_a, in_b = np.intersect1d(places[a], places[b], True, True)
                    if len(both):
                        joint.append((number, both))
                        peaks.append((impacts[a][in_a] + impacts[b][in_b]).max())
            yield _row(INDEX, docs=block["docs"], terms=terms, ends=ends, places=places, impacts=impacts,
                       peaks=np.maximum.reduceat(impacts, ends[:-1]) if len(terms) else impacts,
                       pairs=np.array([n for n, _ in joint], np.int32), pair_ends=_ends([len(both) for _, both in joint]),
                       pair_places=np.concatenate([both for _, both in joint]) if joint else np.zeros(0, np.int32),
                       pair_peaks=np.array(peaks, np.int64))

    return blocks.mapInArrow(run, INDEX)


class Unit:
    """One or two terms of a query within a block, and the most that they can add to a score."""

    def __init__(self, lists: list[tuple[np.ndarray, np.ndarray]], peaks: list[int], joint: np.ndarray, joint_peak: int):
        self.lists, self.joint = lists, joint
        self.single = max(peaks)  # in documents with one of the terms
        self.bound = max(self.single, joint_peak)

    def candidates(self, below: int, least: int) -> list[np.ndarray]:
        """Lists of the documents that may reach ``least`` if all other units that they hold add ``below`` at most."""
        if below + self.bound < least:
            return []
        if below + self.single < least:
            return [self.joint]  # only both terms together are enough
        return [places for places, _ in self.lists]


def best_in_block(units: list[Unit], size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents of a block that score ``least`` (1 or more) or higher."""
    units = sorted(units, key=lambda unit: unit.bound)
    bounds = _ends(np.array([unit.bound for unit in units], np.int64))
    wanted = np.zeros(size, bool)
    for unit, below in zip(units, bounds.tolist()):
        for places in unit.candidates(below, least):
            wanted[places] = True
    found = np.flatnonzero(wanted)
    scores = np.zeros(len(found), np.int64)
    for unit, below in zip(reversed(units), reversed(bounds[:-1].tolist())):
        if not len(found):
            break
        for places, impacts in unit.lists:
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            scores += impacts[at] * (places[at] == found)
        open_ = scores + below >= least
        found, scores = found[open_], scores[open_]
    return found, scores


def _search(blocks: DataFrame, queries: list[list[tuple[int, ...]]], numbers: dict[tuple[int, ...], int], k: int) -> DataFrame:
    """``(query, doc_id, score)``: for each query, the ``k`` best documents of every task."""
    shared = blocks.sparkSession.sparkContext.broadcast((queries, numbers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, numbers = shared.value
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(queries)
        for block in _rows(batches):
            at = {term: i for i, term in enumerate(block["terms"].tolist())}
            pair_at = {pair: i for i, pair in enumerate(block["pairs"].tolist())}
            ends, pair_ends = block["ends"].tolist(), block["pair_ends"].tolist()
            peaks, pair_peaks = block["peaks"].tolist(), block["pair_peaks"].tolist()
            for q, query in enumerate(queries):
                units = []
                for members in query:
                    held = [at[term] for term in members if term in at]
                    if held:
                        i = pair_at.get(numbers.get(members, -1), -1)
                        joint = block["pair_places"][pair_ends[i]:pair_ends[i + 1]] if i >= 0 else nothing
                        units.append(Unit([(block["places"][ends[j]:ends[j + 1]], block["impacts"][ends[j]:ends[j + 1]]) for j in held],
                                          [peaks[j] for j in held], joint, pair_peaks[i] if i >= 0 else 0))
                docs, scores = best[q]
                least = int(scores[-1]) if len(scores) == k else 1
                if sum(unit.bound for unit in units) < least:
                    continue
                places, found = best_in_block(units, len(block["docs"]), max(1, least))
                docs, scores = np.concatenate([docs, block["docs"][places]]), np.concatenate([scores, found])
                order = np.lexsort([docs, -scores])[:k]
                best[q] = docs[order], scores[order]
        sizes = [len(scores) for _, scores in best]
        docs = np.concatenate([docs for docs, _ in best] or [nothing])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(docs, mask=docs == NO_ID),
             pa.array(np.concatenate([scores for _, scores in best] or [nothing]))], names=["query", "doc_id", "score"])

    return blocks.mapInArrow(run, "query long, doc_id long, score long")


def _paired(terms: list[int], weight: np.ndarray) -> list[tuple[int, ...]]:
    """The terms of a query in pairs, the heaviest together: they seldom meet, so their joint maximum is low."""
    ordered = sorted(terms, key=lambda term: (-weight[term], term))
    return [tuple(sorted(ordered[i:i + 2])) for i in range(0, len(ordered), 2)]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each ``item_id`` of ``queries``: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z as a-z; they are compared by 64-bit hashes. A term's weight falls
    with the number of documents that hold it. Its impact in a document grows
    with its count there and falls with the document's length. All terms of an
    item count once; rows that share an ``item_id`` (also null) make one item.

    Only scores above 0 are returned. Equal scores rank by ascending ``doc_id``,
    null first; repeated rows rank one by one. A null text has no terms. Other
    columns are not read, and an empty table on either side gives an empty
    result.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _, bounds = word_hashes(batch["text"], OUTSIDE)
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))], names=["item_id", "terms"])

    kind = queries.schema["item_id"].dataType.simpleString()
    terms = queries.select("item_id", "text").mapInArrow(hashed, f"item_id {kind}, terms array<long>").select(
        "item_id", F.explode("terms").alias("term")).distinct()
    asked, _ = stage(terms.groupBy("item_id").agg(F.collect_list("term").alias("terms")), "queries")
    groups = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // GROUP_TERMS)
    result = None
    for group in range(groups):
        # about GROUP_TERMS terms
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        own = [np.array(row.terms, np.int64).view(np.uint64) for row in rows]
        vocabulary = np.unique(np.concatenate(own))
        counted, counted_path = stage(postings(docs, vocabulary), "postings")
        weight, held, total = weights(counted, len(vocabulary))
        paired = [_paired(np.searchsorted(vocabulary, terms).tolist(), weight) for terms in own]
        pairs = sorted({pair for query in paired for pair in query if len(pair) == 2})
        blocks, blocks_path = stage(index(counted, weight, held, total, pairs), "index")
        unstage(counted, counted_path)
        found, _ = stage(_search(blocks, paired, {pair: i for i, pair in enumerate(pairs)}, k), "found")
        unstage(blocks, blocks_path)
        items = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"query long, item_id {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).join(items, "query").select(
            "item_id", "rank", "doc_id", "score")
        result = best if result is None else result.union(best)
    if result is None:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return result
