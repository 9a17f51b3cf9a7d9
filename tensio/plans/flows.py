"""Where students go next: from sector to sector over the rounds, and when a residence closes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensio.functions.nulls import ratio
from tensio.operators.fill import DEFAULT_CHUNK_ROWS, fill_down
from tensio.operators.staging import stage
from tensio.plans.rollups import round_number

# closed residences of a year that are followed in one array
LANE = 64
# the ways of a year are dealt into blocks by where they lead; more than ``BLOCK_WAYS`` of all ways add one
BLOCKS = 16
BLOCK_WAYS = 16_000_000
ARRIVED = pa.schema([("year", pa.int32()), ("lane", pa.int32()), ("at", pa.int32()), ("shares", pa.list_(pa.float64()))])


def round_flow(facts: DataFrame) -> DataFrame:
    """Students of each round and sector by the round and sector of their next request.

    A student's next round is the next higher one that they request in that
    year, in any sector; without one both columns are null. A student with
    several sectors in either round counts once for each pair.
    """
    rows = facts.select("year", "sector", "student", round_number("round_label").alias("round_no")).where(
        F.col("year").isNotNull() & F.col("sector").isNotNull() & F.col("student").isNotNull() & F.col("round_no").isNotNull())
    # a student has few rounds and sectors, so the lists and the window stay short
    rounds = rows.groupBy("year", "student", "round_no").agg(F.collect_set("sector").alias("sectors"))
    own = Window.partitionBy("year", "student").orderBy("round_no")
    following = rounds.select("year", "round_no", "sectors", F.lead("round_no").over(own).alias("next_round"),
                              F.lead("sectors").over(own).alias("next_sectors"))
    pairs = following.select("year", "round_no", F.explode("sectors").alias("sector"), "next_round", "next_sectors").select(
        "year", "round_no", "sector", "next_round", F.explode_outer("next_sectors").alias("next_sector"))
    return pairs.groupBy("year", "round_no", "sector", "next_round", "next_sector").agg(F.count("*").alias("students"))


def common_paths(facts: DataFrame, least_share: float = 0.001, longest: int = 5) -> DataFrame:
    """Paths through sectors that at least ``least_share`` of the students take within a year.

    ``path`` lists the sectors asked for round after round, several in one round
    together. A student takes a path who asks for its sectors in this order;
    rounds and sectors between don't matter. ``longest`` is the most sectors of a
    path. ``students`` counts each student once a year, ``share`` is of all who
    asked in a known round.
    """
    rounds = facts.select("year", "sector", "student", round_number("round_label").alias("round_no")).dropna().groupBy(
        "year", "student", "round_no").agg(F.array_sort(F.collect_set("sector")).alias("sectors"))
    # a student has few rounds in a year
    taken, _ = stage(rounds.groupBy("year", "student").agg(
        F.array_sort(F.collect_list(F.struct("round_no", "sectors")))["sectors"].alias("sequence")).select("sequence"), "paths")
    students = taken.count()
    if not students:
        return taken.select(F.col("sequence").alias("path"), F.lit(0).cast("bigint").alias("students"), F.lit(0.0).alias("share"))
    found = PrefixSpan(minSupport=least_share, maxPatternLength=longest).findFrequentSequentialPatterns(taken)
    return found.select(F.col("sequence").alias("path"), F.col("freq").alias("students"), (F.col("freq") / students).alias("share"))


def _asked(request_rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Distinct ``residence``, ``year`` and ``student`` of the raw requests, closed residences included."""
    named = fill_down(request_rows.select("row_no", "residence", "year", "student"), "residence", "row_no", chunk_rows=chunk_rows)
    return named.select("residence", "year", "student").dropna().distinct()


def closure_shift(request_rows: DataFrame, closures: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Where else the applicants of each closed residence-year asked for a room that year.

    One row per closure and other open residence with the applicants who also
    asked there, and one with a null ``other_residence`` for those who asked
    nowhere else (0 included).
    """
    asked = _asked(request_rows, chunk_rows)
    closed = closures.select("residence", "year").dropna().distinct()
    applicants = closed.join(asked, ["residence", "year"], "left")
    others = asked.join(closed, ["residence", "year"], "left_anti").groupBy("year", "student").agg(
        F.collect_list("residence").alias("others"))
    found = applicants.join(others, ["year", "student"], "left")
    # every applicant gives one entry per other residence, and one that tells whether there is none
    alone = (F.col("student").isNotNull() & F.col("others").isNull()).cast("bigint")
    entries = F.concat(
        F.transform(F.coalesce("others", F.array().cast("array<string>")), lambda name: F.struct(name.alias("name"), F.lit(1).cast("bigint").alias("n"))),
        F.array(F.struct(F.lit(None).cast("string").alias("name"), alone.alias("n"))))
    return found.select("residence", "year", F.explode(entries).alias("entry")).groupBy(
        "residence", "year", F.col("entry.name").alias("other_residence")).agg(F.sum("entry.n").alias("students"))


def shared_requests(asked: DataFrame) -> DataFrame:
    """Students who ask for both of two residences in a year: ``year, residence, other_residence, students``."""
    # a student asks for few residences, so the pairs of one student stay few
    lists = asked.groupBy("year", "student").agg(F.collect_set("residence").alias("all")).where(F.size("all") > 1)
    first = lists.select("year", "all", F.explode("all").alias("residence"))
    return first.select("year", "residence", F.explode("all").alias("other_residence")).where(
        "residence <> other_residence").groupBy("year", "residence", "other_residence").agg(F.count("*").alias("students"))


def _arriving(ways: pa.Table, moving: pa.Table) -> pa.Table:
    """Shares of the applicants of up to ``LANE`` closed residences that arrive at each residence of ``ways``."""
    here, shares = moving["at"].to_numpy(), pc.list_flatten(moving["shares"]).to_numpy().reshape(-1, LANE)
    if not len(here) or not ways.num_rows:
        return ARRIVED.empty_table()
    to = ways["to"].to_numpy()
    order = np.argsort(to, kind="stable")
    to, at, part = to[order], ways["at"].to_numpy()[order], ways["part"].to_numpy()[order]
    start = np.zeros((max(at.max(), here.max()) + 1, LANE))
    np.add.at(start, here, shares)
    names, place = np.unique(to, return_inverse=True)
    arrived = np.zeros((len(names), LANE))
    for i in range(0, len(to), 1 << 14):
        cut = slice(i, i + (1 << 14))
        first = np.flatnonzero(np.diff(place[cut], prepend=-1))
        arrived[place[cut][first]] += np.add.reduceat(start[at[cut]] * part[cut, None], first)
    some = arrived.any(axis=1)
    count = int(some.sum())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * LANE, pa.int32()), pa.array(arrived[some].ravel()))
    keys = [pa.array(np.full(count, ways[key][0].as_py()), pa.int32()) for key in ("year", "lane")]
    return pa.table([*keys, pa.array(names[some], pa.int32()), lists], schema=ARRIVED)


def closure_settlement(request_rows: DataFrame, closures: DataFrame, facts: DataFrame, moves: int = 8,
                       chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Where the applicants of each closed residence-year end up, when full residences send students on.

    Applicants move to the residences that share most requests with the one they
    leave, in proportion. A residence keeps the share of arrivals that its places
    are of its demand (all, if it has places enough; none, if it is closed or has
    no places), and the others move on, up to ``moves`` times. One row per
    closure and residence that keeps anyone, with the ``share`` of the closed
    one's applicants and their number ``students``; the row with a null
    ``other_residence`` holds those who find no room. Shares sum to 1.

    The closures of a year are followed together, ``LANE`` in one array per
    residence, so a way between two residences is read once for all of them.
    """
    asked, _ = stage(_asked(request_rows, chunk_rows), "asked")
    demand = asked.groupBy("year", "residence").agg(F.count("*").alias("demand"))
    closed = closures.select("residence", "year").dropna().distinct().join(demand, ["year", "residence"], "left")
    offered = facts.where("year is not null and residence is not null").groupBy("year", "residence").agg(
        F.max("places_total").alias("places"))
    # windows over one row per residence of a year, and over its closures
    named = Window.partitionBy("year").orderBy("residence")
    closed, _ = stage(closed.withColumn("number", F.row_number().over(named) - 1), "closed")
    kept = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(ratio("places", "demand"), F.lit(0.0))))
    sites, _ = stage(demand.join(offered, ["year", "residence"], "left").join(
        closed.select("year", "residence", F.lit(True).alias("closed")), ["year", "residence"], "left").select(
        "year", "residence", (F.row_number().over(named) - 1).alias("site"),
        F.when(F.col("closed"), 0.0).otherwise(kept).alias("kept")), "sites")

    # one row per pair of residences: the window holds the partners of one residence
    leaving = Window.partitionBy("year", "residence")
    left = sites.select("year", "residence", F.col("site").alias("at"), (1 - F.col("kept")).alias("leaves")).where("leaves > 0")
    reached = sites.select("year", F.col("residence").alias("other_residence"), F.col("site").alias("to"))
    lanes = closed.select("year", F.expr(f"number div {LANE}").cast("int").alias("lane")).distinct()
    ways, _ = stage(shared_requests(asked).join(closed.select("year").distinct(), "year", "left_semi").withColumn(
        "part", F.col("students") / F.sum("students").over(leaving)).join(left, ["year", "residence"]).join(
        reached, ["year", "other_residence"]).select("year", "at", "to", (F.col("part") * F.col("leaves")).alias("part")), "ways")
    blocks = BLOCKS + ways.count() // BLOCK_WAYS
    by_block = ways.join(lanes, "year").withColumn("block", F.pmod("to", F.lit(blocks))).groupBy("year", "lane", "block")

    begin = closed.join(sites, ["year", "residence"]).select(
        "year", F.expr(f"number div {LANE}").cast("int").alias("lane"), F.col("site").alias("at"),
        F.transform(F.sequence(F.lit(0), F.lit(LANE - 1)), lambda i: (i == F.col("number") % LANE).cast("double")).alias("shares"))
    # those who ever arrive within n moves come from the start, or from where they arrived within n - 1
    moving = begin
    for _ in range(moves):
        everywhere = moving.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("year", "lane", "block")
        arrived, _ = stage(by_block.cogroup(everywhere).applyInArrow(
            _arriving, "year int, lane int, at int, shares array<double>"), "arrived")
        moving = begin.union(arrived)

    settled = arrived.join(sites.where("kept > 0").select("year", F.col("site").alias("at"), "kept", F.col("residence").alias(
        "other_residence")), ["year", "at"]).select("year", "lane", "other_residence", "kept", F.posexplode("shares")).where("col > 0").select(
        "year", (F.col("lane") * LANE + F.col("pos")).alias("number"), "other_residence", (F.col("col") * F.col("kept")).alias("share"))
    placed = settled.groupBy("year", "number").agg(F.sum("share").alias("placed"))
    without = closed.join(placed, ["year", "number"], "left").select(
        "year", "number", F.lit(None).cast("string").alias("other_residence"),
        F.greatest(F.lit(0.0), 1 - F.coalesce("placed", F.lit(0.0))).alias("share"))
    return settled.union(without).join(closed, ["year", "number"]).select(
        "residence", "year", "other_residence", F.round("share", 6).alias("share"),
        F.round(F.col("share") * F.coalesce("demand", F.lit(0)), 3).alias("students"))
