"""128-bit SimHash fingerprints of documents, their likeness, and search within a Hamming radius.

A text's terms are its runs of ``width`` words (all its words, if it has
fewer). The hash of every term votes on each bit, for 1 or against it, with
the term's length in bytes as its weight: long terms say more about a text
than runs of function words. The share of equal bits then estimates the angle
between two texts' weighted term counts.

``near_counts`` finds all fingerprints within a radius through permuted block
tables: the bits are cut into 8 blocks, each table brings two of them to the
front, and fingerprints within 6 bits agree on the front of at least one of
the 28 tables. Front bits are the shuffle key, so each table is looked up by
equality only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tensio.llm.batches import map_slices, slices
from tensio.llm.words import mix, word_hashes

BITS = 128
BLOCKS = 8
RADIUS = BLOCKS - 2
# fingerprints, and queries, of one front value that a task compares at once
PART_CODES = 100_000
PLACE = ["number", "front", "part", "kind", "high", "low"]
CODE = StructType([StructField("high", LongType()), StructField("low", LongType())])
_FACTORS = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93], np.uint64)


def simhashes(column: pa.Array, width: int = 3) -> np.ndarray:
    """The fingerprint of each text as two 64-bit numbers; a text without words has zeros."""
    words, lengths, bounds = word_hashes(column)
    out = np.zeros((len(column), 2), np.uint64)
    for row in range(len(column)):
        start, end = int(bounds[row]), int(bounds[row + 1])
        run = min(width, end - start)
        if not run:
            continue
        votes = np.zeros(BITS, np.float64)
        total = 0.0
        for first in range(start, end - run + 1, 1 << 16):
            last = min(end - run + 1, first + (1 << 16))
            terms, weights = words[first:last].copy(), lengths[first:last].astype(np.float32)
            for k in range(1, run):
                terms = terms * np.uint64(0x9E3779B97F4A7C15) + words[first + k:last + k]
                weights += lengths[first + k:last + k]
            both = np.stack([mix(terms, int(f)) for f in _FACTORS], axis=1)
            bits = np.unpackbits(both.view(np.uint8), axis=1)
            votes += weights @ bits.astype(np.float32)
            total += float(weights.sum(dtype=np.float64))
        out[row] = np.packbits(2 * votes > total).view(np.uint64)
    return out


def with_codes(df: DataFrame, texts: dict[str, str], width: int = 3) -> DataFrame:
    """Replace text columns by their fingerprints: ``texts`` maps each column to the name of its fingerprint.

    A fingerprint is a struct of two numbers, ``high`` and ``low``; that of a
    null, empty or blank text is zero. Other columns pass unchanged.
    """
    kept = df.drop(*texts).schema
    schema = StructType([*kept.fields, *(StructField(new, CODE) for new in texts.values())])

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = [batch[name] for name in kept.names]
            for name in texts:
                codes = simhashes(batch[name], width).view(np.int64)
                columns.append(pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(codes[:, i])) for i in (0, 1)], names=["high", "low"]))
            return pa.RecordBatch.from_arrays(columns, names=schema.names)
        return work

    return map_slices(df, make, schema)


def likeness(one: Column, other: Column) -> Column:
    """Estimated cosine of two texts' term weights from their fingerprints, 0 to 1; 1 for equal ones."""
    apart = sum(F.bit_count(one[part].bitwiseXOR(other[part])) for part in ("high", "low"))
    return F.when(apart >= BITS // 2, 0.0).otherwise(F.cos(apart * (np.pi / BITS)))


def digits(code: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(code[part]), 16, "0") for part in ("high", "low")]))


def _block(number: int) -> Column:
    source = F.col("high" if number < BLOCKS // 2 else "low")
    return F.shiftright(source, 16 * (number % (BLOCKS // 2))).bitwiseAND(F.lit(0xFFFF))


def _loads(codes: DataFrame, part_codes: int) -> np.ndarray:
    """How many of ``codes`` have each value of each block, where these are more than ``part_codes``.

    A front value is held by no more fingerprints than either of its blocks, and
    there are few block values, so this tells at little cost which fronts may be large.
    """
    blocks = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), _block(i).alias("value")) for i in range(BLOCKS)]))
    counts = codes.select(blocks.alias("b")).groupBy("b.block", "b.value").agg(F.count("*").alias("n"))
    loads = np.zeros((BLOCKS, 1 << 16), np.int64)
    for row in counts.filter(F.col("n") > part_codes).toLocalIterator():
        loads[row.block, row.value] = row.n
    return loads


def _deal(df: DataFrame, query: bool, loads: list[np.ndarray], part_codes: int) -> DataFrame:
    """The places of each fingerprint or query in the block tables: ``number``, ``front``, ``part``, ``kind``, code.

    The fingerprints of a large front are cut into parts, and so are its
    queries; every part of the one meets every part of the other.
    """
    shared = df.sparkSession.sparkContext.broadcast(loads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2048):
                halves = [part[name].to_numpy().view(np.uint64) for name in ("high", "low")]
                values = [(halves[i // 4] >> np.uint64(16 * (i % 4)) & np.uint64(0xFFFF)).astype(np.int64)
                          for i in range(BLOCKS)]
                draw = mix(mix(halves[0]) + halves[1])
                for number, (a, b) in enumerate(combinations(range(BLOCKS), 2)):
                    code_parts, query_parts = (
                        np.minimum(load[a][values[a]], load[b][values[b]]) // part_codes + 1 for load in shared.value)
                    own_parts, copies = (query_parts, code_parts) if query else (code_parts, query_parts)
                    own = (draw % own_parts.astype(np.uint64)).astype(np.int64)
                    rows = np.repeat(np.arange(len(own)), copies)
                    other = np.arange(len(rows)) - np.repeat(np.cumsum(copies) - copies, copies)
                    cell = other * query_parts[rows] + own[rows] if query else own[rows] * query_parts[rows] + other
                    columns = [np.full(len(rows), number), (values[a] << 16 | values[b])[rows], cell,
                               np.full(len(rows), 0 if query else 1), *[half.view(np.int64)[rows] for half in halves]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=PLACE)

    return df.select("high", "low").mapInArrow(run, ", ".join(f"{name} long" for name in PLACE))


def near_counts(codes: DataFrame, queries: DataFrame, radius: int = RADIUS, part_codes: int = PART_CODES) -> DataFrame:
    """For each query fingerprint, how many other fingerprints of ``codes`` lie within ``radius`` bits.

    Both tables have distinct rows of ``high`` and ``low``. Returns ``high``,
    ``low`` and ``near``; a query without neighbours has no row. A front value
    that very many share is spread over tasks of about ``part_codes``
    fingerprints and as many queries.
    """
    if radius > RADIUS:
        raise ValueError(f"the block tables find fingerprints within {RADIUS} bits at most")
    tables = list(combinations(range(BLOCKS), 2))
    loads = [_loads(codes, part_codes), _loads(queries, part_codes)]
    dealt = _deal(codes, False, loads, part_codes).union(_deal(queries, True, loads, part_codes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come sorted by table and front, a front's queries before its fingerprints
        key, asked = None, np.zeros((0, 2), np.int64)
        for batch in batches:
            rows = np.stack([batch[n].to_numpy() for n in PLACE], axis=1)
            new = np.flatnonzero(np.any(rows[1:, :4] != rows[:-1, :4], axis=1)) + 1
            out, counts = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
            for a, b in zip([0, *new.tolist()], [*new.tolist(), len(rows)]):
                if a == b:
                    continue
                front, own = tuple(rows[a, :3].tolist()), rows[a:b, 4:]
                if front != key:
                    key, asked = front, np.zeros((0, 2), np.int64)
                if rows[a, 3] == 0:
                    asked = np.concatenate([asked, own])
                    continue
                if not len(asked):
                    continue
                near = np.zeros(len(asked), np.int64)
                step = max(1, (1 << 20) // len(asked))
                for at in range(0, len(own), step):
                    apart = asked[:, None, :] ^ own[None, at:at + step, :]
                    bits = np.bitwise_count(apart.view(np.uint64)).sum(axis=2, dtype=np.int64)
                    same = np.ascontiguousarray(apart).view(np.uint16).reshape(*bits.shape, BLOCKS) == 0
                    # count a pair only in the first table that brings it together
                    one, other = tables[front[0]]
                    earlier = same[:, :, :other].sum(axis=2) == 1
                    near += ((bits <= radius) & (bits > 0) & earlier).sum(axis=1)
                out.append(asked[near > 0])
                counts.append(near[near > 0])
            found = np.concatenate(out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(np.concatenate(counts))],
                names=["high", "low", "near"])

    ordered = dealt.repartition("number", "front", "part").sortWithinPartitions(
        "number", "front", "part", "kind")
    return ordered.mapInArrow(run, "high long, low long, near long").groupBy("high", "low").agg(
        F.sum("near").alias("near"))
