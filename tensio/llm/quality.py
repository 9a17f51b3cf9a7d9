"""Text quality by compression against dictionaries of good and bad text.

Two zstandard dictionaries are made of labelled texts, one of good and one of
bad ones. A text that resembles the good ones shrinks more with the good
dictionary. The difference of the two compressed sizes per byte of text, and
the compressed size per byte itself, go through a logistic curve fitted on the
labelled texts, which makes the score a probability.

The text is compressed in blocks, so that the dictionary matters as much at
the end of a long text as at its start; every block of the text counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensio.llm.batches import map_slices, texts
from tensio.operators.staging import stage

BLOCK = 1024
# bytes of a compressed block that do not depend on its content
OVERHEAD = 9
SAMPLE_ROWS = 3000
DICTIONARY_BYTES = 384 << 10


@dataclass(frozen=True)
class Model:
    """Dictionaries and the fitted curve: weights of 1, the size difference and the size."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def compressors(good: bytes, bad: bytes):
    return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
        data, dict_type=zstandard.DICT_TYPE_RAWCONTENT), level=3, write_content_size=False,
        write_checksum=False, write_dict_id=False) for data in (good, bad)]


def features(text: bytes, pair) -> tuple[float, ...]:
    """1, difference of the compressed sizes (bad less good) and their mean, per byte of text."""
    if not text:
        return 1.0, 0.0, 0.0
    good = bad = 0
    for start in range(0, len(text), BLOCK):
        part = text[start:start + BLOCK]
        good += len(pair[0].compress(part)) - OVERHEAD
        bad += len(pair[1].compress(part)) - OVERHEAD
    return 1.0, 10 * (bad - good) / len(text), (good + bad) / 2 / len(text)


def logistic(rows: np.ndarray, wanted: np.ndarray, ridge: float = 1.0, times: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method; each row counts ``times``."""
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (times * (wanted - chance)) - ridge * weights
        curve = (rows * (times * chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(rows.shape[1])
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def passage(text: bytes, size: int) -> bytes:
    """``size`` bytes of ``text``, from a place that its hash picks; a shorter text is taken whole."""
    start = xxhash.xxh3_64_intdigest(text) % max(1, len(text) - size + 1)
    return text[start:start + size]


def _share(samples: int, size: int) -> int:
    return max(1, size // max(1, samples) - 1)


def dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A passage of every sample, all of one length, that fill ``size`` bytes together."""
    share = _share(len(samples), size)
    return b"\n".join(passage(text, share) for text in samples) or b"\n" * 8


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on columns ``doc_id``, ``text`` and ``quality`` (0 or 1; other values and null texts are skipped).

    Learns from at most ``sample_rows`` different rows of each label, those
    that hash lowest. To fit the curve, each half of them is measured whole
    with dictionaries made of the other half; its offset then follows the share
    of good texts among all labelled ones. Texts are measured in tasks, and
    only their passages for the dictionaries are collected. Without two rows of
    each label every text scores 0.5.
    """
    usable = labelled.filter(F.col("quality").isin(0, 1) & (F.length("text") > 0)).select(
        "text", F.col("quality").cast("int").alias("quality"), F.xxhash64("doc_id", "text").alias("draw"))
    draws, _ = stage(usable.select("quality", "draw"), "quality-draws")
    counts = dict(draws.groupBy("quality").count().collect())
    chosen = [[row.draw for row in draws.filter(F.col("quality") == label).select("draw").distinct().orderBy(
        "draw").limit(sample_rows).collect()] for label in (0, 1)]
    if min(map(len, chosen)) < 2:
        return Model(b"\n" * 8, b"\n" * 8, (0.0, 0.0, 0.0))
    sample, _ = stage(usable.filter(F.col("draw") <= F.when(F.col("quality") == 0, chosen[0][-1]).otherwise(
        chosen[1][-1])), "quality-sample")
    # a dictionary of half the sample takes the longest passages
    room = [_share(len(draws) // 2, DICTIONARY_BYTES) for draws in chosen]

    def cut():
        return lambda batch: pa.RecordBatch.from_arrays(
            [batch["quality"], batch["draw"], pa.array([passage(text, room[label]) for text, label in zip(
                texts(batch["text"]), batch["quality"].to_pylist())], pa.binary())], names=["quality", "draw", "passage"])

    found = {(row.quality, row.draw): bytes(row.passage) for row in map_slices(
        sample, cut, "quality int, draw long, passage binary").dropDuplicates(["quality", "draw"]).collect()}
    bad, good = ([found[label, draw] for draw in draws] for label, draws in enumerate(chosen))
    halves = [(dictionary(good[half::2]), dictionary(bad[half::2])) for half in (0, 1)]
    other_half = {(label, draw): 1 - at % 2 for label, draws in enumerate(chosen) for at, draw in enumerate(draws)}
    shared = labelled.sparkSession.sparkContext.broadcast((halves, other_half))

    def measure():
        halves, other_half = shared.value
        pairs = [compressors(*half) for half in halves]

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys = zip(batch["quality"].to_pylist(), batch["draw"].to_pylist())
            rows = [features(text, pairs[other_half[key]]) for text, key in zip(texts(batch["text"]), keys)]
            return pa.RecordBatch.from_arrays([batch["quality"], batch["draw"], pa.array(rows, pa.list_(pa.float64()))],
                                              names=["quality", "draw", "features"])
        return work

    measured = sorted(map_slices(sample, measure, "quality int, draw long, features array<double>").dropDuplicates(
        ["quality", "draw"]).collect())
    weights = logistic(np.array([row.features for row in measured]),
                       np.array([float(row.quality) for row in measured]), ridge=0.1)
    weights[0] += math.log(counts[1] / counts[0]) - math.log(len(good) / len(bad))
    return Model(dictionary(good), dictionary(bad), tuple(weights.tolist()))


def _scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    pair = compressors(model.good, model.bad)

    def scores(column: pa.Array) -> np.ndarray:
        sums = [sum(w * x for w, x in zip(model.weights, features(text, pair))) for text in texts(column)]
        return 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -30, 30)))
    return scores


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        scores = _scorer(shared.value)
        return lambda batch: pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores(batch["text"]))],
                                                        names=["doc_id", "score"])

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        scores = _scorer(shared.value)
        return lambda batch: batch.filter(pa.array(scores(batch["text"]) >= threshold))

    return map_slices(docs, make, docs.schema)
