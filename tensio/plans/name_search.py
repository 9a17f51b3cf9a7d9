"""Suggest the residence behind sheet names that the name dictionary lacks.

Names are compared with aliases by edit distance, but only where the two can
be close enough. An alias is cut into ``limit + 1`` pieces; with at most
``limit`` edits one piece stays as it is, and moves by ``limit`` characters at
most. So names and aliases are joined on (alias length, piece, its text), which
loses no pair and keeps the others apart.

The fewer edits, the longer the pieces and the fewer pairs share one. So equal
names are looked for first, then those one edit apart, and so on; each step
takes only the names without an alias so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensio.operators.staging import stage
from tensio.plans.etl import TOTAL_ROW, standardise_names

# parts that the aliases, and the names which share a piece, are dealt into, since many residences are named alike
PARTS = 16


def plain(name: str) -> Column:
    """Lower case, trimmed, each run of spaces, tabs and line breaks as one space."""
    return F.trim(F.regexp_replace(F.lower(name), "[ \t\r\n]+", " "))


def _piece(text: Column, length: Column, number: int, limit: int, shift: int) -> Column:
    """Key of piece ``number`` of an alias of ``length``, read from ``text`` ``shift`` characters on; null outside it."""
    begin = F.floor(length * number / (limit + 1)).cast("int")
    end = F.floor(length * (number + 1) / (limit + 1)).cast("int")
    inside = (begin + shift >= 0) & (end + shift <= F.length(text))
    return F.when(inside, F.struct(length.alias("length"), F.lit(number).alias("number"),
                                   F.substring(text, begin + shift + 1, end - begin).alias("text")))


def _nearest(names: DataFrame, full: DataFrame, limit: int) -> DataFrame:
    """``name``, ``suggestion`` and ``distance`` of the nearest alias within ``limit`` edits, for names that have one."""
    numbers = range(limit + 1)
    size = F.length("alias")
    alias_keys = full.repartition(PARTS, "alias").select("alias", "suggestion", F.explode(F.array(
        *[_piece(F.col("alias"), size, i, limit, 0) for i in numbers])).alias("key")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    lengths = F.sequence(F.greatest(F.length("name") - limit, F.lit(0)), F.length("name") + limit)
    name_keys = names.select("name", F.explode(lengths).alias("length")).select("name", F.explode(F.array(
        *[_piece(F.col("name"), F.col("length"), i, limit, shift)
          for i in numbers for shift in range(-limit, limit + 1)])).alias("key")).where("key is not null").distinct().withColumn(
        "part", F.pmod(F.hash("name"), F.lit(PARTS)))
    near = name_keys.join(alias_keys, ["key", "part"]).select(
        "name", "suggestion", F.levenshtein("name", "alias", limit).alias("distance")).where("distance >= 0")
    return near.groupBy("name").agg(F.min(F.struct("distance", "suggestion")).alias("best")).select("name", "best.*")


def suggest(capacity_rows: DataFrame, stock_rows: DataFrame, aliases: DataFrame, limit: int = 4) -> DataFrame:
    """``raw_name``, ``suggestion`` and ``distance`` of every sheet name that equals no alias.

    The suggestion is the full name of the nearest alias, the first by code
    point among equally near ones; both are null when no alias is within
    ``limit`` edits.
    """
    names = (capacity_rows.select(F.col("residence").alias("raw_name"))
             .unionByName(stock_rows.select(F.col("residence").alias("raw_name")))
             .where(F.col("raw_name").isNotNull() & (F.col("raw_name") != TOTAL_ROW)).distinct())
    known = aliases.where(F.col("alias").isNotNull()).select("alias").distinct()
    unknown, _ = stage(names.join(known.withColumnRenamed("alias", "raw_name"), "raw_name", "left_anti").withColumn(
        "name", plain("raw_name")), "unknown-names")
    full, _ = stage(standardise_names(known, aliases, "alias", "suggestion").select(
        plain("alias").alias("alias"), "suggestion"), "full-names")
    waiting, found = unknown.select("name").distinct(), []
    for edits in range(limit + 1):
        nearest, _ = stage(_nearest(waiting, full, edits), "nearest")
        found.append(nearest)
        waiting = waiting.join(nearest, "name", "left_anti")
    return unknown.join(reduce(DataFrame.union, found), "name", "left").select("raw_name", "suggestion", "distance")
