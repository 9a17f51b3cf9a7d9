"""Log probability of texts under a word model whose unseen words come from a subword lattice.

The vocabulary is that of an existing SentencePiece model together with the
words of the training texts. A word's probability sums over all its
segmentations: the word as one entry, weighted by its count, and every way to
build it from pieces. Piece weights start from the scores in the model file
and are fitted to the training words by expectation maximisation; the sum over
segmentations is a forward recursion over the word's characters in log space.

Texts also repeat their own words. Each token is drawn as if from an urn that
starts with the word probabilities above, weighing ``URN`` tokens, and gains
every word that the text uses. The chance of a text then depends only on how
often it uses each word, so rare words can be looked up by a join.

Counts cover the whole corpus and stay distributed. Only words that make up at
least one in ``HEAD`` training tokens are sent to every task, so there are
``HEAD`` of them at most whatever the corpus; all others are joined.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensio.llm.batches import map_slices, slices, texts
from tensio.operators.staging import stage

HEAD = 200_000
FLUSH = 400_000
EM_PASSES = 2
URN = 2000.0
END = "\n"


def initial_weights(model: bytes) -> dict[str, float]:
    """Log weights of the pieces of a model file, from their scores; they sum to less than one.

    A BPE model scores a piece by its merge rank, and frequency falls about as
    the inverse of the rank; other models score by log probability.
    """
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    scores: dict[str, float] = {}
    for i in range(loaded.get_piece_size()):
        if loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i):
            continue
        piece = loaded.id_to_piece(i).replace("▁", "").lower()
        if piece:
            scores[piece] = max(scores.get(piece, -math.inf), loaded.get_score(i))
    ranked = min(scores.values(), default=0.0) < -1000
    weights = {p: 1 / (50 - s) if ranked else math.exp(s) for p, s in scores.items()}
    total = sum(weights.values()) / 0.7
    return {p: math.log(w / total) for p, w in weights.items()} | {END: math.log(0.2)}


def repeats(chance: float, count: int) -> float:
    """Log10 chance of drawing a word of log10 probability ``chance`` ``count`` times, before dividing by the urn's size."""
    weight = URN * 10 ** chance
    more = math.lgamma(weight + count) - math.lgamma(weight + 1) if count > 1 else 0.0
    return math.log10(URN) + chance + more / math.log(10)


class Lattice:
    """All segmentations of a word into weighted pieces; unknown characters are spelt as bytes."""

    def __init__(self, weights: dict[str, float]):
        self.end = weights[END]
        self.longest = max(map(len, weights))
        # beginnings of pieces are held with chance 0, so that a search stops where no piece goes on
        self.chances = {piece[:n]: 0.0 for piece in weights for n in range(1, len(piece))}
        self.chances |= {piece: math.exp(w) for piece, w in weights.items()}
        # one part in 10,000 is left for characters outside the vocabulary
        self.spelt = [1e-4 / 256 ** n for n in range(5)]

    def forward(self, word: str, edges: list[tuple[int, str, float]] | None = None,
                scales: dict[int, float] | None = None) -> tuple[list[float], float]:
        """Probability of each beginning of ``word``, and the log of a scale that applies to the last of them.

        The scale keeps long words from vanishing: it is the log-space part of
        the sum. ``edges`` gets the start, text and chance of every piece,
        ``scales`` the places where the scale changes and by how much.
        """
        find, size, scale = self.chances.get, len(word), 0.0
        sums = [1.0] + [0.0] * size
        for start in range(size):
            here = sums[start]
            if here < 1e-150:
                scale += math.log(here)
                if scales is not None:
                    scales[start] = here
                for at in range(start, min(size, start + self.longest) + 1):
                    sums[at] /= here
                here = 1.0
            char = word[start]
            sums[start + 1] += here * self.spelt[1 if char < "\x80" else len(char.encode())]
            for end in range(start + 1, size + 1):
                piece = word[start:end]
                chance = find(piece)
                if chance is None:
                    break
                if chance:
                    sums[end] += here * chance
                    if edges is not None:
                        edges.append((start, piece, chance))
        return sums, scale

    def log_chance(self, word: str) -> float:
        sums, scale = self.forward(word)
        return math.log(sums[-1]) + scale + self.end

    def uses(self, word: str, into: dict[str, float]) -> None:
        """Add the expected number of uses of each piece in ``word``."""
        edges: list[tuple[int, str, float]] = []
        scales: dict[int, float] = {}
        sums, _ = self.forward(word, edges, scales)
        into[END] += 1.0
        after = [0.0] * len(word) + [1.0 / sums[-1]]
        at = len(edges) - 1
        for start in range(len(word) - 1, -1, -1):
            char = word[start]
            value = after[start + 1] * self.spelt[1 if char < "\x80" else len(char.encode())]
            before = sums[start]
            while at >= 0 and edges[at][0] == start:
                _, piece, chance = edges[at]
                chance *= after[start + len(piece)]
                value += chance
                into[piece] += before * chance
                at -= 1
            after[start] = value
            if scales and start in scales:
                # what comes before was summed on the former scale
                for place in range(start, min(len(word), start + self.longest) + 1):
                    after[place] /= scales[start]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``uses``: its count in rows where ``held_out`` is false (0 if it occurs elsewhere only)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            for word in other:
                train.setdefault(word, 0)
            out = pa.RecordBatch.from_arrays(
                [pa.array(train.keys(), pa.binary()).cast(pa.string()), pa.array(train.values(), pa.int64())],
                names=["word", "uses"])
            train.clear()
            other.clear()
            return out

        train, other = Counter(), set()
        for batch in batches:
            for part in slices(batch):
                for text, held in zip(texts(part["text"]), part["held_out"].to_pylist()):
                    (other if held else train).update(text.lower().split())
                if len(train) + len(other) > FLUSH:
                    yield flush()
        yield flush()

    return docs.select("text", "held_out").mapInArrow(run, "word string, uses long").groupBy("word").agg(
        F.sum("uses").alias("uses"))


def fit_pieces(words: DataFrame, weights: dict[str, float], passes: int = EM_PASSES) -> dict[str, float]:
    """Piece weights under which the training words, each counted once, are most likely.

    Words count once, not by use, because the pieces serve unseen words, and
    those resemble the many rare words more than the few common ones.
    """
    for _ in range(passes):
        shared = words.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, uses = Lattice(shared.value), defaultdict(float)
            for batch in batches:
                for word in batch["word"].to_pylist():
                    lattice.uses(word, uses)
            yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()),
                                              pa.array(uses.values(), pa.float64())], names=["piece", "uses"])

        # a row per piece of the given vocabulary at most
        found = dict(words.filter("uses > 0").select("word").mapInArrow(
            run, "piece string, uses double").groupBy("piece").agg(F.sum("uses")).collect())
        total = sum(found.values())
        if not total:
            return weights
        # 0.999 and a share for pieces without use leave room for spelt characters
        spread = 0.001 * total / len(weights)
        weights = {p: math.log(0.998 * (found.get(p, 0.0) + spread) / (total * 1.001)) for p in weights}
    return weights


def score(docs: DataFrame, model_path: str) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, ``held_out``), learning where ``held_out`` is false.

    A text's tokens are its words (A-Z as a-z) and one end. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training
    texts), ``train_tokens``, ``base_score`` (add-one word model) and ``score``
    (log10 probability under the word, piece and urn model). A null text is empty:
    it has the end only. Repeated rows are scored each. Other columns are not
    read. ``model_path`` is a SentencePiece model that the driver can read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    words, _ = stage(word_counts(docs), "words")
    ends = docs.filter(~F.col("held_out")).count()
    uses, types, once = words.filter("uses > 0").agg(
        F.coalesce(F.sum("uses"), F.lit(0)), F.count("*"), F.count(F.when(F.col("uses") == 1, 1))).first()
    tokens, types = uses + ends, types + (ends > 0)
    with open(model_path, "rb") as file:
        weights = fit_pieces(words, initial_weights(file.read()))

    # how often a token is a new word, seen from the words that training has once
    new = min(0.5, max(once, 1) / max(tokens, 2))
    base_unit = math.log10(tokens + types + 1)
    shared = spark.sparkContext.broadcast(weights)

    def make():
        lattice = Lattice(shared.value)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            model = []
            for word, count in zip(batch["word"].to_pylist(), batch["uses"].to_pylist()):
                pieces = math.log(new) + lattice.log_chance(word)
                whole = math.log((1 - new) * count / tokens) if count else -math.inf
                top = max(pieces, whole)
                model.append((top + math.log(math.exp(pieces - top) + math.exp(whole - top))) / math.log(10))
            return pa.RecordBatch.from_arrays([batch["word"], batch["uses"], pa.array(model, pa.float64())],
                                              names=["word", "uses", "model"])
        return work

    valued, _ = stage(map_slices(words, make, "word string, uses long, model double"), "word-scores")
    head = F.col("uses") * HEAD >= max(tokens, 1)
    table = spark.sparkContext.broadcast({
        row.word.encode(): (row.uses, row.model) for row in valued.filter(head).toLocalIterator()})
    end_model = math.log10((1 - new) * ends / tokens) if ends else math.log10(new)

    def look_up():
        known, log_urn, begin = table.value, math.log10(URN), math.lgamma(URN)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns: list[list] = [[] for _ in range(6)]
            for text in texts(batch["text"]):
                counts = Counter(text.lower().split())
                n, seen, base, model = 1, int(ends > 0), math.log10(ends + 1) - base_unit, end_model
                rare, times = [], []
                for word, count in counts.items():
                    n += count
                    found = known.get(word)
                    if found is None:
                        rare.append(word)
                        times.append(count)
                    else:
                        seen += count
                        base += count * (math.log10(found[0] + 1) - base_unit)
                        model += repeats(found[1], count) if count > 1 else log_urn + found[1]
                model += log_urn - (math.lgamma(URN + n) - begin) / math.log(10)
                for column, value in zip(columns, (n, seen, base, model, rare, times)):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int32()))
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            arrays[4] = arrays[4].cast(pa.list_(pa.string()))
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], *arrays],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare", "times"])
        return work

    partly, _ = stage(map_slices(
        docs, look_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, "
        "rare array<string>, times array<int>").withColumn("row", F.monotonically_increasing_id()), "partly-scored")
    rare = partly.select("row", F.explode(F.arrays_zip("rare", "times")).alias("t")).select(
        "row", F.col("t.rare").alias("word"), F.col("t.times").alias("times"))
    # the same sum as in ``repeats``, term by term
    again = F.when(F.col("times") > 1, F.aggregate(
        F.sequence(F.lit(1), F.col("times") - 1), F.lit(0.0),
        lambda done, k: done + F.log10(URN * F.pow(F.lit(10.0), F.col("model")) + k))).otherwise(0.0)
    added = rare.join(valued.filter(~head), "word").groupBy("row").agg(
        F.sum(F.when(F.col("uses") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * (F.log10(F.col("uses") + 1) - base_unit)).alias("more_base"),
        F.sum(math.log10(URN) + F.col("model") + again).alias("more_model"))

    def plus(own: str, more: str):
        return F.col(own) + F.coalesce(F.col(more), F.lit(0))

    return partly.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "more_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), plus("base", "more_base").alias("base_score"),
        plus("model", "more_model").alias("score"))
