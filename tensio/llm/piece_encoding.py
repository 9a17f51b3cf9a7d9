"""Encode texts with an existing SentencePiece BPE vocabulary, with seeded merge-dropout, and decode them.

Merges are taken from an agenda, best score first and leftmost among equals.
With dropout, each candidate merge is skipped by a draw of its own, which
depends on the seed, the document and the word's place in it. So every use of a
word is cut anew, while the same seed always gives the same pieces. Pieces that the vocabulary lacks become byte
pieces, so any text decodes to itself.

Pieces never reach over the start of a word, so a text is encoded word by word.
The outcomes met so far are remembered, for each word as a tree: its root is the
word without skipped merges, and each branch skips one more. All words of a batch
walk their trees together, as arrays; only outcomes that are new are merged.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from copy import copy
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensio.llm.batches import map_slices
from tensio.llm.words import Numbers, mix

MARK = "▁"
# outcomes remembered per task at most
CACHE = 1_500_000
# characters of a word for which 64 draws are enough
SHORT = 21
# words merged at a time
SIDE_BY_SIDE = 4096


class Vocabulary:
    """Piece ids and merge ranks of a BPE model file with byte pieces."""

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
        special = [loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i)
                   for i in range(len(self.pieces))]
        self.ids = {p: i for i, (p, s) in enumerate(zip(self.pieces, special)) if not s}
        self.ranks = {p: -loaded.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        self.bytes = [loaded.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # what each id writes; bytes that are no character alone are held as lone surrogates
        self.written = ["" if s else p.replace(MARK, " ") for p, s in zip(self.pieces, special)]
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b]).decode("utf-8", "surrogateescape")
        if any(i == loaded.unk_id() for i in self.bytes):
            raise ValueError("the vocabulary has no byte pieces, so it cannot encode every text")
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("the vocabulary has pieces that reach over the start of a word")

    def bytes_of(self, text: str) -> list[int]:
        """``text`` in byte pieces."""
        return [self.bytes[b] for b in text.encode()]


def merge_short(word: str, ranks: dict[str, float], limit: int = 0, draws: int = 0) -> tuple[list[str], int]:
    """Pieces of a short word and how many merges were considered; the agenda is a plain list with a rank for each pair.

    The merge considered as number ``n`` (from 0) is skipped if ``n < limit``
    and bit ``n`` of ``draws`` is set.
    """
    none = float("inf")
    draws &= (1 << limit) - 1
    number = 0
    parts = list(word)
    agenda = [ranks.get(pair, none) for pair in map(str.__add__, parts, parts[1:])]
    while agenda:
        best = min(agenda)
        if best == none:
            break
        i = agenda.index(best)
        number += 1
        if draws >> number - 1 & 1:
            agenda[i] = none
            continue
        merged = parts[i] + parts[i + 1]
        parts[i:i + 2] = (merged,)
        del agenda[i]
        if i < len(agenda):
            agenda[i] = ranks.get(merged + parts[i + 1], none)
        if i:
            agenda[i - 1] = ranks.get(parts[i - 1] + merged, none)
    return parts, number


def merge_long(word: str, ranks: dict[str, float], limit: int = 0, draws: int = 0) -> tuple[list[str], int]:
    """The same for a word of any length; the agenda is a heap."""
    draws &= (1 << limit) - 1
    skips = draws.to_bytes(draws.bit_length() // 8 + 1, "little")
    number, last = 0, 8 * len(skips)
    parts = list(word)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    agenda = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in ranks]
    heapify(agenda)
    while agenda:
        _, i, merged = heappop(agenda)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != merged:
            continue  # one of the two has been merged meanwhile
        number += 1
        if number <= last and skips[number - 1 >> 3] >> (number - 1 & 7) & 1:
            continue
        parts[i], parts[j] = merged, ""
        after[i] = k = after[j]
        if k < len(parts):
            before[k] = i
            if (pair := merged + parts[k]) in ranks:
                heappush(agenda, (ranks[pair], i, pair))
        if before[i] >= 0 and (pair := parts[before[i]] + merged) in ranks:
            heappush(agenda, (ranks[pair], before[i], pair))
    return [part for part in parts if part], number


def encode_word(word: str, vocabulary: Vocabulary, limit: int = 0, draws: int = 0) -> tuple[array, int]:
    """Ids of one word (spaces written as ``MARK``) and how many merges were considered."""
    parts, number = (merge_short if len(word) <= 32 else merge_long)(word, vocabulary.ranks, limit, draws)
    out = array("i")
    for part in parts:
        piece = vocabulary.ids.get(part)
        if piece is None:
            out.extend(vocabulary.bytes_of(part))
        else:
            out.append(piece)
    return out, number


def draws_at(chance: float, at: np.ndarray) -> np.ndarray:
    """64 bits for each of the numbers ``at`` (16 apart or more), every bit set with ``chance`` (in steps of 1/65536)."""
    out = np.zeros(len(at), np.uint64)
    steps = int(chance * 65536)
    for digit in range(16):
        # halves the chance so far, and adds a half where the binary digit is 1
        if steps >> digit & 1:
            out |= mix((at + np.uint64(digit)) * np.uint64(0x9E3779B97F4A7C15))
        elif steps & (1 << digit) - 1:
            out &= mix((at + np.uint64(digit)) * np.uint64(0x9E3779B97F4A7C15))
    return out


def skip_draws(chance: float, key: int, first: int, size: int) -> np.ndarray:
    """The draws of the places ``first`` and following under ``key``."""
    return draws_at(chance, np.arange(first, first + size, dtype=np.uint64) * np.uint64(16) + np.uint64(key))


class Merger:
    """Merges many short words side by side: each step considers the next merge of every word."""

    none = np.iinfo(np.int32).max

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        # the piece of each character by code point; below -1 if it has none
        self.chars = -2 - np.arange(0x110000, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        self.chars[ord(" ")] = self.chars[ord(MARK)]
        self.bytes = np.array(vocabulary.bytes, np.int32)
        order = {score: i for i, score in enumerate(sorted(set(vocabulary.ranks.values())))}
        pairs = sorted((ids[piece[:cut]] << 32 | ids[piece[cut:]], order[score], ids[piece])
                       for piece, score in vocabulary.ranks.items() for cut in range(1, len(piece))
                       if piece[:cut] in ids and piece[cut:] in ids)
        keys, ranks, wholes = zip(*pairs) if pairs else ((-1,), (self.none,), (-1,))
        self.keys, self.ranks, self.wholes = np.array(keys, np.int64), np.array(ranks, np.int32), np.array(wholes, np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; ``none`` where the pair makes no piece (-1: no neighbour)."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], self.none), self.wholes[at]

    def spell(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by their bytes; ``sizes`` are the parts of each word."""
        odd = parts < 0
        if not odd.any():
            return parts, sizes
        texts = [chr(code).encode("utf-8") for code in (-2 - parts[odd]).tolist()]
        lengths = np.ones(len(parts), np.int64)
        lengths[odd] = [len(text) for text in texts]
        out = np.repeat(parts, lengths)
        out[np.repeat(odd, lengths)] = self.bytes[np.frombuffer(b"".join(texts), np.uint8)]
        return out, np.add.reduceat(lengths, np.cumsum(sizes) - sizes)

    def merge(self, codes: np.ndarray, lengths: np.ndarray, limits: np.ndarray, draws: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``merge_short`` for words given as code points in a row.

        Returns the ids of all words in a row, how many each has, and how many
        merges were considered.
        """
        width = int(lengths.max()) + 1
        inside = np.arange(width) < lengths[:, None]
        parts = np.full(inside.shape, -1, np.int32)
        parts[inside] = self.chars[codes]
        ranks = np.full(inside.shape, self.none, np.int32)
        ranks[:, :-1], _ = self.find(parts[:, :-1], parts[:, 1:])
        result, numbers = np.full_like(parts, -1), np.zeros(len(parts), np.int64)
        rows, columns = np.arange(len(parts)), np.arange(width)
        for number in range(3 * width):
            at = ranks.argmin(axis=1)
            going = ranks[np.arange(len(rows)), at] < self.none
            ended = rows[~going]
            result[ended], numbers[ended] = parts[~going], number
            rows, at, parts, ranks = rows[going], at[going], parts[going], ranks[going]
            if not len(rows):
                break
            skipped = (number < limits[rows]) & (draws[rows] >> np.uint64(min(number, 63)) & np.uint64(1)).astype(bool)
            ranks[skipped, at[skipped]] = self.none
            own = np.flatnonzero(~skipped)
            i = at[own]
            _, whole = self.find(parts[own, i], parts[own, i + 1])
            # the right part of each merged pair goes, and what follows moves up
            source = np.minimum(columns + (columns > i[:, None]), width - 1)
            moved = np.take_along_axis(parts[own], source, 1)
            moved_ranks = np.take_along_axis(ranks[own], source, 1)
            line = np.arange(len(own))
            moved[line, i] = whole
            moved_ranks[line, i], _ = self.find(whole, moved[line, np.minimum(i + 1, width - 1)])
            before = np.flatnonzero(i > 0)
            moved_ranks[before, i[before] - 1], _ = self.find(moved[before, i[before] - 1], whole[before])
            parts[own], ranks[own] = moved, moved_ranks
        kept = result != -1
        return *self.spell(result[kept], kept.sum(axis=1)), numbers


class Outcomes:
    """Pieces of short words for the merges skipped so far, as nodes of one tree per word.

    A node stands for a word and the skips among its first ``limit`` merges.
    ``open`` has the bits of the later merges, which a draw may still skip; each
    of them has a place in ``below`` for the node that it leads to.
    """

    def __init__(self, merger: Merger, dropout: bool):
        self.merger, self.dropout = merger, dropout
        self.words: list[str] = []
        self.word, self.limit, self.open = array("i"), array("i"), array("Q")
        self.first, self.below = array("q"), array("i", [0])
        self.ids, self.ends = array("i", [0]), array("q", [1])

    def add(self, words: np.ndarray, limits: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """New nodes for numbered words: the outcomes if only the first ``limits`` of ``draws`` apply."""
        texts = [self.words[word] for word in words.tolist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        # words of like length are merged together, few enough to stay in the processor's cache
        order = np.argsort(lengths, kind="stable")
        starts = np.cumsum(lengths) - lengths
        parts, sizes, numbers = [], [], []
        for at in range(0, len(order), SIDE_BY_SIDE):
            own = order[at:at + SIDE_BY_SIDE]
            ends = np.cumsum(lengths[own])
            places = np.repeat(starts[own] - ends + lengths[own], lengths[own]) + np.arange(ends[-1])
            for out, found in zip((parts, sizes, numbers), self.merger.merge(codes[places], lengths[own], limits[own], draws[own])):
                out.append(found)
        words, limits, sizes, numbers = words[order], limits[order], np.concatenate(sizes), np.concatenate(numbers)
        later = np.maximum(0, numbers - limits) * self.dropout
        first = len(self.word)
        self.word.frombytes(words.astype(np.int32).tobytes())
        self.limit.frombytes(limits.astype(np.int32).tobytes())
        one = np.uint64(1)
        self.open.frombytes((((one << later.astype(np.uint64)) - one) << limits.astype(np.uint64)).tobytes())
        self.first.frombytes((len(self.below) + np.cumsum(later) - later).tobytes())
        self.below.frombytes(np.full(later.sum(), -1, np.int32).tobytes())
        self.ends.frombytes((len(self.ids) + np.cumsum(sizes)).tobytes())
        self.ids.frombytes(np.concatenate(parts).astype(np.int32).tobytes())
        nodes = np.empty(len(order), np.int32)
        nodes[order] = np.arange(first, first + len(order))
        return nodes

    def walk(self, nodes: np.ndarray, draws: np.ndarray) -> None:
        """Move each of ``nodes`` (roots) to the outcome of its draws; -1 stays."""
        at = np.flatnonzero(nodes >= 0)
        while len(at):
            own = nodes[at]
            skip = draws[at] & np.frombuffer(self.open, np.uint64)[own]
            hit = np.flatnonzero(skip)
            at, own, skip = at[hit], own[hit], skip[hit]
            if not len(at):
                break
            bit = np.frexp((skip & (~skip + np.uint64(1))).astype(np.float64))[1] - 1  # the first skip
            place = np.frombuffer(self.first, np.int64)[own] + bit - np.frombuffer(self.limit, np.int32)[own]
            new = np.flatnonzero(np.frombuffer(self.below, np.int32)[place] < 0)
            if len(new):
                places, first = np.unique(place[new], return_index=True)
                i = new[first]
                made = self.add(np.frombuffer(self.word, np.int32)[own[i]], bit[i].astype(np.int64) + 1, draws[at[i]])
                np.frombuffer(self.below, np.int32)[places] = made
            nodes[at] = np.frombuffer(self.below, np.int32)[place]


class Encoder:
    """Encodes and decodes whole texts."""

    words = re.compile(f" *[^ {MARK}]+| +|{MARK}")
    raw = re.compile("[\udc80-\udcff]")

    def __init__(self, vocabulary: Vocabulary, dropout: float, seed: int, remembered: int = CACHE):
        self.vocabulary, self.dropout, self.seed, self.remembered = vocabulary, dropout, seed, remembered
        self.merger = Merger(vocabulary)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.roots = Numbers(), array("i")
        self.outcomes = Outcomes(self.merger, self.dropout > 0)

    def fresh(self) -> Encoder:
        """An encoder with the same tables that remembers nothing yet."""
        other = copy(self)
        other.forget()
        return other

    def _long(self, word: str, key: int, place: int) -> array:
        """Ids of a word whose merges may need more draws than 64: each character adds three at most."""
        word = word.replace(" ", MARK)
        if not self.dropout:
            return encode_word(word, self.vocabulary)[0]
        own = xxhash.xxh3_64_intdigest(place.to_bytes(8, "little"), key)
        draws = skip_draws(self.dropout, own, 0, 3 * len(word) // 64 + 1)
        return encode_word(word, self.vocabulary, 64 * len(draws), int.from_bytes(draws.astype("<u8").tobytes(), "little"))[0]

    def _learn(self, new: list[str]) -> None:
        """Roots of words not met before; -1 for long ones and for the space mark itself."""
        own = np.fromiter((len(word) <= SHORT and word != MARK for word in new), bool, len(new))
        roots = np.full(len(new), -1, np.int32)
        self.outcomes.words += new
        if own.any():
            short = np.flatnonzero(own)
            zero = np.zeros(len(short), np.int64)
            roots[short] = self.outcomes.add(short + len(self.roots), zero, zero.astype(np.uint64))
        self.roots.frombytes(roots.tobytes())

    def encode_all(self, texts: list[str], salts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and where each text's ids end (from 0).

        ``salts`` (the documents' ids, say) vary the segmentations. A space is
        set before each text, so that its first word gets the pieces that it has
        elsewhere. A space mark in the text itself is written as bytes, so that
        it does not decode to a space.
        """
        if len(self.outcomes.word) > self.remembered:
            self.forget()
        words: list[str] = []
        counts = [0]
        for text in texts:
            if text:
                words += self.words.findall(" " + text)
            counts.append(len(words))
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self._learn(self.numbers.since(known))
        if not words:
            return np.zeros(0, np.int32), np.zeros(len(counts), np.int64)
        nodes = np.frombuffer(self.roots, np.int32)[numbers]
        keys = [xxhash.xxh3_64_intdigest(f"{self.seed}:{salt}") for salt in salts]
        sizes = np.diff(counts)
        places = np.arange(len(words)) - np.repeat(counts[:-1], sizes)
        if self.dropout:
            at = places.astype(np.uint64) * np.uint64(16) + np.repeat(np.array(keys, np.uint64), sizes)
            self.outcomes.walk(nodes, draws_at(self.dropout, at))
        ends = np.frombuffer(self.outcomes.ends, np.int64)
        lengths = np.where(nodes < 0, 0, ends[nodes + 1] - ends[nodes])
        apart = {}
        for i in np.flatnonzero(nodes < 0).tolist():
            text = np.searchsorted(counts, i, side="right") - 1
            own = self.vocabulary.bytes_of(MARK) if words[i] == MARK else self._long(words[i], keys[text], int(places[i]))
            apart[i], lengths[i] = own, len(own)
        out = np.concatenate([[0], np.cumsum(lengths)])
        starts = np.where(nodes < 0, 0, ends[nodes])
        # words set apart read anything here and are filled in below
        source = np.repeat(starts - out[:-1], lengths) + np.arange(out[-1])
        if apart:
            source[np.repeat(nodes < 0, lengths)] = 0
        ids = np.frombuffer(self.outcomes.ids, np.int32)[source]
        for i, own in apart.items():
            ids[out[i]:out[i + 1]] = own
        return ids, out[counts]

    def encode(self, text: str, salt: int = 0) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text], [salt])[0]

    def decode(self, ids: Iterable[int]) -> str:
        text = "".join(map(self.vocabulary.written.__getitem__, ids))
        if not text.isascii() and self.raw.search(text):
            text = text.encode("utf-8", "surrogateescape").decode()
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def _encoder(model: bytes, dropout: float, seed: int) -> Encoder:
    """An encoder whose tables serve all tasks of this Python process.

    Tasks work with ``fresh`` copies, so that what they remember goes when they
    end, and not only with the process, which may run other stages next.
    """
    return Encoder(Vocabulary(model), dropout, seed)


def encode(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """``doc_id``, ``ids`` (array of piece ids), ``n_pieces`` and ``lossless`` of every row.

    ``model_path`` is a SentencePiece BPE model that the driver can read.
    ``lossless`` tells that the ids were decoded again and gave the text. A
    null text counts as empty and has no ids; rows that repeat an id and text
    get the same ids. Other columns are not read.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = _encoder(shared.value, dropout, seed).fresh()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            given = [text or "" for text in batch["text"].to_pylist()]
            ids, ends = encoder.encode_all(given, [doc or 0 for doc in batch["doc_id"].to_pylist()])
            same = [encoder.decode(ids[a:b].tolist()) == text for text, a, b in zip(given, ends.tolist(), ends[1:].tolist())]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], lists, pa.array(np.diff(ends), pa.int64()), pa.array(same, pa.bool_())],
                names=["doc_id", "ids", "n_pieces", "lossless"])
        return work

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make,
                      "doc_id long, ids array<int>, n_pieces long, lossless boolean")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from the ``ids`` of ``encode``; null ids give an empty text."""
    with open(model_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = _encoder(shared.value, 0.0, 0)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [encoder.decode(ids or ()) for ids in batch["ids"].to_pylist()]
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string())],
                                              names=["doc_id", "text"])
        return work

    return map_slices(encoded.select("doc_id", "ids"), make, "doc_id long, text string")
