"""Encode texts with an existing byte-pair vocabulary whose words carry an end mark, and decode them.

All new words of a block of rows are merged together. An index maps each pair of
neighbouring symbols to all its positions in the block. The ranks that occur are
taken in ascending order; each merges its pair at every position at once, and the
index gets the pairs that arise beside the merged symbols. The cost grows with
the number of merges, not with the number of words times their length.

Ranks in ascending order give the result of merging word by word as long as no
merge needs a symbol that only a later merge makes. Vocabularies that break this
rule are refused.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tensio.llm.batches import slices
from tensio.llm.words import Numbers

# rows and bytes of a block
BLOCK_ROWS = 1 << 13
BLOCK_BYTES = 8 << 20
# ids remembered per task process, for words met before
REMEMBERED = 3_000_000
GONE = -1


def printable_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Merges:
    """Symbols and merges of a vocabulary, and the pair index over many words."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], end: str):
        chars = printable_bytes()
        self.inner = np.array([ids[c] for c in chars], np.int64)
        self.final = np.array([ids[c + end] for c in chars], np.int64)
        self.pairs = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        # ranks by pair: a symbol takes 24 bits at most
        self.ranks = {a << 24 | b: rank for rank, (a, b, _) in reversed([*enumerate(self.pairs)])}
        made: dict[int, int] = {}
        for rank, (_, _, whole) in enumerate(self.pairs):
            made.setdefault(whole, rank)
        if any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(self.pairs)):
            raise ValueError("a merge needs a symbol that only a later merge makes")
        keys = np.array(list(self.ranks), np.int64)
        order = np.argsort(keys)
        self.keys, self.key_ranks = keys[order], np.array(list(self.ranks.values()), np.int64)[order]

    def positions(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """Ascending positions of every mergeable pair in ``symbols``, by rank."""
        if not len(self.keys):
            return {}
        pairs = symbols[:-1] << 24 | symbols[1:]
        pairs[(symbols[:-1] < 0) | (symbols[1:] < 0)] = -1
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        found = np.flatnonzero(self.keys[at] == pairs)
        ranks = self.key_ranks[at[found]]
        order = np.argsort(ranks, kind="stable")
        found, ranks = found[order], ranks[order]
        edges = np.flatnonzero(np.diff(ranks, prepend=-1, append=-1))
        places = found.tolist()
        return {int(ranks[a]): places[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())}

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` (none empty) in a row, and the number of ids of each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1)  # a gap follows every word
        start = np.full(int(ends[-1]) + 1 if len(words) else 1, GONE, np.int64)
        inside = np.ones(len(start), bool)
        inside[0] = inside[ends] = False
        raw = np.frombuffer(b"".join(words), np.uint8)
        start[inside] = self.inner[raw]
        last = ends - 1
        start[last] = self.final[raw[np.cumsum(lengths) - 1]]
        index = self.positions(start)
        symbols = start.tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        active = list(index)
        heapify(active)
        ranks, pairs = self.ranks.get, self.pairs
        while active:
            rank = heappop(active)
            left, right, whole = pairs[rank]
            places = index.pop(rank)
            if left == right:
                places.sort()  # of overlapping pairs the first is merged
            for i in places:
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue  # another merge took one of the two
                symbols[i], symbols[j] = whole, GONE
                k = after[i] = after[j]
                before[k] = i
                h = before[i]
                for place, one, other in ((i, whole, symbols[k]), (h, symbols[h], whole)):
                    if one >= 0 and other >= 0 and (new := ranks(one << 24 | other)) is not None:
                        if new in index:
                            index[new].append(place)
                        else:
                            index[new] = [place]
                            heappush(active, new)
        merged = np.array(symbols, np.int64)
        kept = merged >= 0
        running = np.concatenate([[0], np.cumsum(kept)])
        return merged[kept], running[ends] - running[ends - lengths]


class Encoder:
    """Encodes and decodes whole texts like the tokenizer that ``definition`` (its JSON) describes."""

    # Latin text needs only lower case; anything else is left to the tokenizer's own normalisation
    other = re.compile("[^\x00-\x1b\x20-ſ]")

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        self.library = Tokenizer.from_str(definition)
        described = json.loads(definition)
        model = described["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges(model["vocab"], merges, model["end_of_word_suffix"])
        self.tokens = {i: t for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        # longer ones first, so that one that begins like another is found
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                if self.special else "(?!)()")
        # the word classes of the tokenizer's pattern, spelled out for Latin text
        kinds = {c: unicodedata.category(c)[0] for c in map(chr, range(0x180))}
        letters, digits = ("".join(re.escape(c) for c, k in kinds.items() if k == kind) for kind in "LN")
        self.words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^\\s{letters}{digits}]+")
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.ends = array("i"), array("q", [0])

    def split(self, text: str) -> list[str]:
        """Words of ``text``, in order; special tokens stand for themselves."""
        found: list[str] = []
        for part in self.marks.split(text) if "<" in text or not self.special else (text,):
            if part in self.special:
                found.append(part)
            elif not part:
                continue
            elif self.other.search(part) is None:
                found += self.words.findall(part.lower())
            else:
                normal = self.library.normalizer.normalize_str(part)
                pieces = self.library.pre_tokenizer.pre_tokenize_str(normal)
                found += [normal[a:b] for _, (a, b) in pieces]
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and where each text's ids end (from 0)."""
        if len(self.ids) > self.remembered:
            self.forget()
        words: list[str] = []
        counts = [0]
        for text in texts:
            words += self.split(text)
            counts.append(len(words))
        known = len(self.numbers)
        places = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = self.numbers.since(known)
        if new:
            ids, sizes = self.merges.merge([word.encode() for word in new])
            if any(mark in self.numbers and self.numbers[mark] >= known for mark in self.special):
                ids, sizes = self._with_special(new, ids, sizes)
            self.ids.frombytes(ids.astype(np.int32).tobytes())
            self.ends.frombytes((np.cumsum(sizes) + self.ends[-1]).tobytes())
        edges, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.int32)
        starts, sizes = edges[places], edges[places + 1] - edges[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])] if len(ids) else np.zeros(0, np.int32)
        return flat, ends[counts]

    def _with_special(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of special tokens in the place of their merged characters."""
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        parts = [np.array([self.special[w]]) if w in self.special else part for w, part in zip(words, parts)]
        return np.concatenate(parts), np.array([len(part) for part in parts], np.int64)

    def decode(self, ids: list[int]) -> str:
        """Tokens with their end marks, a space between them: the vocabulary names no other way back."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The encoder of this Python process: later tasks find the words of earlier ones."""
    return Encoder(definition)


def _over_blocks(rows: DataFrame, path: str, work: Callable[[Encoder, pa.RecordBatch], pa.RecordBatch],
                 schema: str) -> DataFrame:
    """Apply ``work`` to blocks of ``rows``, with the encoder of the tokenizer file at ``path``."""
    with open(path, encoding="utf-8") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in slices(batch, BLOCK_ROWS, BLOCK_BYTES):
                yield work(encoder, part)

    return rows.mapInArrow(run, schema)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch["text"].to_pylist()]


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of token ids) and ``n_tokens`` of every row.

    ``path`` is a tokenizer file (JSON) that Spark's driver can read. The ids
    are those of the tokenizers library without added start and end tokens;
    special tokens that a text spells out become their own ids. A null text
    counts as empty and has no ids. Repeated rows and null ids stay rows of
    their own, other columns are not read, and an empty table gives an empty
    result.
    """
    def work(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = encoder.encode(_texts(batch))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
             pa.array(np.diff(ends))], names=["doc_id", "ids", "n_tokens"])

    return _over_blocks(docs.select(F.col("doc_id").cast("long"), "text"), path, work,
                        "doc_id long, ids array<int>, n_tokens long")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``text``: what the tokenizers library gives back for ``ids``; null ids give an empty text."""
    def work(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [encoder.decode(ids or []) for ids in batch["ids"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string())], names=["doc_id", "text"])

    return _over_blocks(encoded.select("doc_id", "ids"), path, work, "doc_id long, text string")


def digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and two digests of every row, to compare encodings without storing them.

    ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit
    integers, ``decoded_sha256`` over the text that they decode to. Rows are
    treated as by ``encode``.
    """
    def work(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = encoder.encode(_texts(batch))
        of_ids, of_text = [], []
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            own = ids[start:end]
            of_ids.append(hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())
            of_text.append(hashlib.sha256(encoder.decode(own.tolist()).encode()).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(ends)), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _over_blocks(docs.select(F.col("doc_id").cast("long"), "text"), path, work,
                        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
