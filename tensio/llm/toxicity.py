"""Toxicity of texts whose insulting words may be disguised.

Writers hide words by leetspeak (``1d10t``), separators (``i-d-i-o-t``,
``i d i o t``) and repetition (``idiooot``). Every token that does not tell by
itself is read as the noisy form of a plain word: every character opens a few
readings, and a Viterbi search under a character trigram model picks the most
likely plain word. All readings of a token have one outline (see ``outline``),
so the search can be left out, without a change of the result, where no telling
word has the token's outline. The restored words are then looked up among the words, and beginnings of words,
that mark toxic texts, and a logistic curve turns what was found into a
probability.

Everything is learned from all labelled texts: which words tell, the character
model, and the curve.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tensio.llm.batches import map_slices, slices
from tensio.llm.quality import logistic
from tensio.operators.staging import stage

TRIGRAMS = 50000
PREFIXES = (4, 5, 6)
CACHE = 200_000
GROUPS = ("clean0", "toxic0", "clean1", "toxic1")

# Letters that a character may stand for
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
            "9": "g", "@": "a", "$": "s", "!": "il", "|": "li", "+": "t", "(": "c", "€": "e"}
SEPARATORS = frozenset("._-*~/\\^'`,:; ")
PUNCTUATION = ".,;:!?\"'()[]{}<>«»…%&#*|"
# single characters with white space between them
SPACED = re.compile(r"(?<!\S)\S(?:\s+\S(?!\S)){3,}")


def _outlines() -> dict[int, str | None]:
    """Characters that share a reading, under one name; separators have none."""
    names: dict[str, str] = {}
    for char, letters in READINGS.items():
        for other in char + letters:
            names[other] = min(letters)
    return {ord(c): name for c, name in names.items()} | {ord(c): None for c in SEPARATORS}


OUTLINES = _outlines()
REPEATED = re.compile(r"([^\n])\1+")


def outline(token: str) -> str:
    """What all readings of ``token`` have in common: no separators, no repeats, one name for characters alike."""
    return REPEATED.sub(r"\1", token.translate(OUTLINES))


@dataclass(frozen=True)
class Model:
    """Log odds of telling words (``stem*`` for beginnings), trigram log chances, curve weights."""

    telling: dict[str, float] = field(default_factory=dict)
    trigrams: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def restore(token: str, trigrams: dict[str, float]) -> str:
    """The most likely plain word behind ``token``: Viterbi over the last two letters read.

    Each character is read as a letter it may stand for, dropped if it is a
    separator, or dropped if it repeats the letter before it.
    """
    unseen = -12.0
    # a word is held as its last letter and the word before it, so long tokens cost no copies
    best: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
    for char in token:
        reached: dict[str, tuple[float, tuple | None]] = {}

        def offer(state: str, value: float, word: tuple | None) -> None:
            if state not in reached or value > reached[state][0]:
                reached[state] = value, word

        letters = READINGS.get(char, char)
        for state, (value, word) in best.items():
            if char in SEPARATORS:
                offer(state, value, word)
                continue
            for letter in letters:
                if letter == state[1]:
                    offer(state, value - 1.0, word)
                offer(state[1] + letter, value + trigrams.get(state + letter, unseen), (letter, word))
        best = reached
    _, _, word = max((value + trigrams.get(state + "$", unseen), state, word) for state, (value, word) in best.items())
    letters = []
    while word:
        letter, word = word
        letters.append(letter)
    return "".join(reversed(letters))


class Reader:
    """Scores tokens, remembering the ones it has seen."""

    def __init__(self, model: Model):
        self.model = model
        self.silent: set[str] = set()
        self.told: dict[str, float] = {}
        self.whole = {outline(name) for name in model.telling if not name.endswith("*")}
        self.stems = {outline(name[:-1]) for name in model.telling if name.endswith("*")}
        self.begun = {name[:n] for name in self.whole | self.stems for n in range(1, len(name) + 1)}
        # most words are told from telling ones by how they start
        self.starts = {name[:min(PREFIXES)] for name in model.telling if name.endswith("*")}
        self.least = min(map(len, self.stems), default=0)
        self.stem_starts = {name[:self.least] for name in self.stems}

    def word(self, word: str) -> float:
        telling = self.model.telling
        if word not in telling and word[:min(PREFIXES)] not in self.starts:
            return 0.0
        return max(telling.get(name, 0.0) for name in word_features(word))

    def read(self, tokens: list[str]) -> None:
        """Remember the log odds of new tokens, which hold no white space.

        Their outlines are taken in one go, as a call for each costs more than the work.
        """
        hidden, owners = [], []
        for token in tokens:
            plain = token.strip(PUNCTUATION)
            if value := self.word(plain):
                self.told[token] = value
                continue
            hidden.append(token)
            owners.append(token)
            if plain != token:
                hidden.append(plain)
                owners.append(token)
        for token, form, shape in zip(owners, hidden, outline("\n".join(hidden)).split("\n")):
            if shape in self.whole or (shape[:self.least] in self.stem_starts and any(
                    shape[:n] in self.stems for n in range(1, max(PREFIXES) + 1))):
                value = self.word(restore(form, self.model.trigrams))
                if value > self.told.get(token, 0.0):
                    self.told[token] = value
        self.silent.update(token for token in tokens if token not in self.told)

    def spaced(self, run: str) -> list[float]:
        """Log odds of the telling words that start anywhere in a run of single characters."""
        # neighbours alike stay together: the search tells whether a letter is doubled
        groups: list[list[str]] = []
        for char in "".join(run.split()):
            name = OUTLINES.get(ord(char), char)
            if name is None:
                continue
            if groups and groups[-1][0] == name:
                groups[-1][1] += char
            else:
                groups.append([name, char])
        found = []
        for start in range(len(groups)):
            shape, stem = "", False
            for end in range(start, len(groups)):
                shape += groups[end][0]
                # a stem tells in a longer word, so one more letter is read
                if shape in self.whole or stem:
                    letters = "".join(group[1] for group in groups[start:end + 1])
                    if value := self.word(restore(letters, self.model.trigrams)):
                        found.append(value)
                stem = shape in self.stems
                if not stem and shape not in self.begun:
                    break
        return found

    def features(self, text: str) -> tuple[float, float, float]:
        """1, the strongest word's log odds, and how many different tokens tell (log scale)."""
        return self.judge(*parts(text))

    def judge(self, tokens: Iterable[str], runs: Iterable[str]) -> tuple[float, float, float]:
        """The features of a text that has these different tokens and runs of single characters."""
        if len(self.silent) + len(self.told) >= CACHE:
            self.silent.clear()
            self.told.clear()
        heard = set(tokens) - self.silent
        if new := [token for token in heard if token not in self.told]:
            self.read(new)
        found = [self.told[token] for token in heard if token in self.told]
        for run in runs:
            found += self.spaced(run)
        return 1.0, max(found, default=0.0), math.log1p(len(found))


def parts(text: str) -> tuple[set[str], list[str]]:
    """The different tokens of a text in lower case, and its runs of single characters with white space between."""
    text = text.lower()
    return set(text.split()), [run[0] for run in SPACED.finditer(text)]


def reduced(docs: DataFrame) -> DataFrame:
    """``docs`` with ``tokens`` and ``runs`` (see ``parts``, separated by spaces) in place of ``text``, which is not null.

    This is all that is learned from, and takes less room than the texts when labels are joined.
    """
    others = [name for name in docs.columns if name != "text"]

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [parts(text) for text in batch["text"].to_pylist()]
            return pa.RecordBatch.from_arrays(
                [*(batch[name] for name in others), pa.array([" ".join(tokens) for tokens, _ in found], pa.string()),
                 pa.array([" ".join("".join(run.split()) for run in runs) for _, runs in found], pa.string())],
                names=[*others, "tokens", "runs"])
        return work

    fields = [field for field in docs.schema if field.name != "text"]
    return map_slices(docs.filter(F.col("text").isNotNull()), make,
                      StructType(fields).add("tokens", "string").add("runs", "string"))


def with_labels(words: DataFrame, labels: DataFrame) -> DataFrame:
    """``words`` of the documents that have a row in ``labels``, which has one row per ``doc_id``.

    Labels grow with the documents, so they are never collected for a broadcast.
    Only they are held in memory: the words, which are far larger, are neither
    sorted nor spilled.
    """
    return words.join(labels.hint("shuffle_hash"), "doc_id")


def _counts(rows: DataFrame) -> DataFrame:
    """For each feature, the texts that hold it: ``clean0`` and ``toxic0`` in one half, ``clean1`` and ``toxic1`` in the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            for group, counter in enumerate(seen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counter), pa.string()), pa.array([group] * len(counter), pa.int32()),
                     pa.array(list(counter.values()), pa.int64())], names=["name", "group", "texts"])
                counter.clear()

        seen = [Counter() for _ in GROUPS]
        for batch in batches:
            for part in slices(batch):
                for tokens, half, label in zip(*(part[name].to_pylist() for name in ("tokens", "half", "toxic"))):
                    words = {token.strip(PUNCTUATION) for token in tokens.split()} - {""}
                    counter = seen[2 * half + label]
                    counter.update(words)
                    for n in PREFIXES:
                        counter.update({word[:n] + "*" for word in words if len(word) > n})
                if sum(map(len, seen)) > 300_000:
                    yield from flush()
        yield from flush()

    return rows.select("tokens", "half", "toxic").mapInArrow(run, "name string, group int, texts long").groupBy("name").agg(
        *[F.sum(F.when(F.col("group") == i, F.col("texts")).otherwise(0)).alias(group) for i, group in enumerate(GROUPS)])


def _trigrams(counts: DataFrame) -> DataFrame:
    """``gram`` and ``uses`` of the letter trigrams, from the words that texts hold (``counts``)."""
    edged = F.concat(F.lit("^^"), "name", F.lit("$"))
    return counts.filter(F.col("name").rlike(r"^\p{L}+$")).select(
        sum(F.col(group) for group in GROUPS).alias("texts"), F.explode(F.transform(
            F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.substring(edged, i, F.lit(3)))).alias("gram")).groupBy(
        "gram").agg(F.sum("texts").alias("uses"))


def _odds(clean: Column, toxic: Column, all_clean: int, all_toxic: int) -> Column:
    """Log odds of a telling feature; null if it doesn't tell."""
    odds = F.log((toxic + 0.2) / (all_toxic + 0.4)) - F.log((clean + 0.2) / (all_clean + 0.4))
    expected = (toxic + clean) * (all_toxic / max(1, all_toxic + all_clean))
    return F.when((odds > 2.5) & (toxic > expected + 4 * F.sqrt(expected)) & (toxic >= 4), odds)


def fit(labelled: DataFrame) -> Model:
    """Fit on columns ``doc_id``, ``text`` and ``toxic`` (0 or 1; other values and null texts are skipped); see ``learn``."""
    return learn(reduced(labelled.select("doc_id", "text", "toxic")))


def learn(labelled: DataFrame) -> Model:
    """Fit on every row of ``reduced`` texts with ``doc_id`` and ``toxic`` (0 or 1; other values are skipped).

    Keeps every telling feature, in 4 toxic texts at least, and the
    ``TRIGRAMS`` commonest trigrams. For the curve each half of the texts is
    judged by the words of the other half, so that no text vouches for its own
    words. Without rows of both labels every text scores 0.5.
    """
    rows, _ = stage(labelled.filter(F.col("toxic").isin(0, 1)).select(
        "tokens", "runs", F.col("toxic").cast("int").alias("toxic"),
        F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2)).cast("int").alias("half")), "labelled-words")
    totals = {(row.half, row.toxic): row["count"] for row in rows.groupBy("half", "toxic").count().collect()}
    if len({label for _, label in totals}) < 2:
        return Model()
    clean0, toxic0, clean1, toxic1 = (totals.get((half, label), 0) for half in (0, 1) for label in (0, 1))
    counts, _ = stage(_counts(rows), "word-labels")
    c0, t0, c1, t1 = (F.col(group) for group in GROUPS)
    telling = counts.select("name", _odds(c0 + c1, t0 + t1, clean0 + clean1, toxic0 + toxic1).alias("all"),
                            _odds(c0, t0, clean0, toxic0).alias("first"), _odds(c1, t1, clean1, toxic1).alias("second")).filter(
        "all is not null or first is not null or second is not null").orderBy("name").collect()
    grams = Counter({row.gram: row.uses for row in _trigrams(counts).orderBy(F.desc("uses"), "gram").limit(TRIGRAMS).collect()})

    def model(which: str) -> Model:
        words = {row.name: row[which] for row in telling if row[which] is not None}
        return Model(words, _character_model(grams, words))

    shared = rows.sparkSession.sparkContext.broadcast((model("second"), model("first")))

    def make():
        readers = [Reader(other) for other in shared.value]

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = np.array([readers[half].judge(tokens.split(), runs.split()) for tokens, runs, half in zip(
                *(batch[name].to_pylist() for name in ("tokens", "runs", "half")))]).reshape(-1, 3)
            return pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found[:, 1]), pa.array(found[:, 2])],
                                              names=["toxic", "strongest", "number"])
        return work

    seen = map_slices(rows, make, "toxic int, strongest double, number double").groupBy(
        "toxic", F.round("strongest", 2), F.round("number", 2)).count().collect()
    seen = np.array(sorted(tuple(map(float, row)) for row in seen))
    curve = np.column_stack([np.ones(len(seen)), seen[:, 1:3]])
    found = model("all")
    return Model(found.telling, found.trigrams, tuple(logistic(curve, seen[:, 0], times=seen[:, 3]).tolist()))


def _character_model(grams: Counter, telling: dict[str, float]) -> dict[str, float]:
    """Trigram log chances: half the weight to the corpus, half to the telling words."""
    own = Counter()
    for word in telling:
        if word.isalpha():
            edged = f"^^{word}$"
            own.update(edged[i:i + 3] for i in range(len(edged) - 2))
    scale = sum(grams.values()) / max(1, sum(own.values()))
    mixed = Counter(grams)
    for gram, n in own.items():
        mixed[gram] += n * scale
    before = Counter()
    for gram, n in mixed.items():
        before[gram[:2]] += n
    return {gram: math.log(n / before[gram[:2]]) for gram, n in mixed.items()}


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        reader, weights = Reader(shared.value), shared.value.weights

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sums = [sum(w * x for w, x in zip(weights, reader.features(text or "")))
                    for text in batch["text"].to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([1 / (1 + math.exp(-min(30.0, max(-30.0, s)))) for s in sums],
                                           pa.float64())], names=["doc_id", "score"])
        return work

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, score double")
