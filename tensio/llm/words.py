"""Hash the words of many texts at once.

A word is a run of characters other than the space and the ASCII control
whitespace (tab to carriage return); A-Z count as a-z. ``word_hashes`` works
on the byte buffer of a whole Arrow column, so the cost per word is a few
vector operations and no Python object is made per word. The buffer is hashed
in parts, as sums take many times the memory of the text itself.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# bytes of text hashed at a time, unless a word is longer
PART_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, PART_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def mix(values: np.ndarray, factor: int = 0xBF58476D1CE4E5B9) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(factor)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(32)
    return out


def _sums(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word of ``raw``, the sum of byte * base^place over its bytes."""
    running = np.zeros(len(raw) + 1, np.uint64)
    terms = _LOWER[raw].astype(np.uint64)
    terms += np.uint64(1)
    terms *= _power_table(_BASE, len(raw))[:len(raw)]
    np.cumsum(terms, out=running[1:])
    # prefix sums count places from the start of ``raw``, so each word's sum is scaled back by its own start
    return (running[starts + lengths] - running[starts]) * _power_table(_BASE_INVERSE, len(raw))[starts]


def word_hashes(column: pa.Array, outside: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text of a string column, in order.

    ``outside`` marks the byte values that separate words (default: white space).

    Returns the 64-bit hash of every word, the byte length of every word, and
    ``bounds`` so that text i has the words ``bounds[i]:bounds[i + 1]``. A null
    text has none.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    offsets = offsets - first
    if first == last:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(column.buffers()[2], np.uint8, count=last)[first:]
    inside = ~outside[raw]
    starting = inside.copy()
    starting[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    starting[edges] = inside[edges]  # a text's first word never continues the text before it
    ending = inside.copy()
    ending[:-1] &= ~inside[1:] | starting[1:]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    hashes, lengths = np.empty(len(starts), np.uint64), ends - starts
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + PART_BYTES, side="right")))
        hashes[done:upto] = _sums(raw[starts[done]:ends[upto - 1]], starts[done:upto] - starts[done], lengths[done:upto])
        done = upto
    return mix(hashes + lengths.astype(np.uint64)), lengths, np.searchsorted(starts, offsets)


class Numbers(dict):
    """Numbers new keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number

    def since(self, known: int) -> list[str]:
        """The keys with the numbers ``known`` and above, in order."""
        return list(islice(reversed(self), len(self) - known))[::-1]
