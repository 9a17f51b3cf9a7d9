"""Shared rollups of the enriched wish table.

Every measure of the reports is computed from one of three rollups instead
of from the wish table itself. Each rollup is one aggregation with a
map-side partial step, so:

* the wish table is scanned (with only the needed columns) and shuffled once
  per rollup, however many measures a report derives from it;
* the shuffle key always contains a high-cardinality column (student, or the
  residence with its capacity values), so a sector or residence holding a
  large share of all rows spreads over many tasks instead of one;
* everything after the rollup works on a table whose size is bounded by
  students x sectors, or by residence-years, not by wishes.

``student_rollup``    one row per (year, sector, student), the student's last
                      round (all rows and eligible rows) and flags;
``residence_student_rollup`` one row per (year, sector, residence, student);
``capacity_rollup``   one row per distinct tuple of the per-residence values
                      (stock, places, complementary places, renewals) with the
                      smallest fact id and coordinate sums.

Distinct-then-sum measures stay exact on ``capacity_rollup`` because the
distinct values of any projection of a distinct set are the distinct values
of that projection of the original rows.

A report derives a dozen measures from the same rollups. ``FactCube``
computes all three rollups in one pass (an aggregation over grouping sets:
one scan of the wish table, one shuffle) and, for reports, checkpoints the
result to the session's checkpoint folder, so every measure of the report
reads that small table instead of scanning the wish table again. Without
materialisation Catalyst pushes each measure's filters below the shared
aggregation, and the branches could not share its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensio.functions.text import extract_digits
from tensio.operators.staging import stage, unstage

# Social tiers that do not qualify for last-round counts (compared exactly).
INELIGIBLE_TIERS = ["", "Hors Barème"]
# Round label of the fourth round, compared exactly.
ROUND4_LABEL = "Tour 4"


def eligible(tier: str | Column = "tier") -> Column:
    """True when the tier is set and is neither '' nor 'Hors Barème'."""
    t = F.col(tier) if isinstance(tier, str) else tier
    return t.isNotNull() & ~t.isin(INELIGIBLE_TIERS)


def round_number(label: str | Column = "round_label") -> Column:
    """All digits of the round label as an integer, null when none."""
    return extract_digits(label)


def student_rollup(facts: DataFrame) -> DataFrame:
    """One row per (year, sector, student) with a non-null student.

    Columns: ``r_last`` the highest round number of the student's rows,
    ``r_last_elig`` the same over eligible-tier rows, ``elig`` whether any row
    has an eligible tier, ``with_places`` whether any row has a places total.
    Null year and null sector are kept as groups.
    """
    rn = round_number("round_label")
    el = eligible("tier")
    return (facts.where(F.col("student").isNotNull())
            .groupBy("year", "sector", "student")
            .agg(F.max(rn).alias("r_last"),
                 F.max(F.when(el, rn)).alias("r_last_elig"),
                 F.bool_or(el).alias("elig"),
                 F.bool_or(F.col("places_total").isNotNull()).alias("with_places")))


def residence_student_rollup(facts: DataFrame) -> DataFrame:
    """One row per (year, sector, residence, student), all four non-null.

    ``round4`` tells whether the student has a row labelled exactly 'Tour 4'.
    """
    return (facts.where(F.col("student").isNotNull() & F.col("year").isNotNull()
                        & F.col("sector").isNotNull() & F.col("residence").isNotNull())
            .groupBy("year", "sector", "residence", "student")
            .agg(F.bool_or(F.coalesce(F.col("round_label") == ROUND4_LABEL, F.lit(False)))
                 .alias("round4")))


CAPACITY_VALUES = ["housing_units", "places_total", "places_compl", "renewals_confirmed"]


def capacity_rollup(facts: DataFrame) -> DataFrame:
    """One row per distinct (year, sector, residence, stock / capacity / renewal values).

    ``first_id`` is the smallest fact id of the tuple's rows; ``lat_sum`` /
    ``lat_n`` and ``lon_sum`` / ``lon_n`` are sums and counts of the non-null
    coordinates of those rows, so means over any coarser group stay exact.
    """
    return (facts.groupBy("year", "sector", "residence", *CAPACITY_VALUES)
            .agg(F.min("fact_id").alias("first_id"),
                 F.sum("lat").alias("lat_sum"), F.count("lat").alias("lat_n"),
                 F.sum("lon").alias("lon_sum"), F.count("lon").alias("lon_n")))


def tier_key(tier: str = "tier") -> Column:
    """Ordering key of a tier: numeric tiers first, highest first, then by text."""
    num = F.col(tier).try_cast("double")
    return F.struct(num.isNull().alias("k0"), F.coalesce(-num, F.lit(0.0)).alias("k1"),
                    F.col(tier).alias("tier"))


CUBE_KEYS = ["year", "sector", "residence", "student", *CAPACITY_VALUES]
STUDENT_SET = ["year", "sector", "student"]
RESIDENCE_STUDENT_SET = ["year", "sector", "residence", "student"]
CAPACITY_SET = ["year", "sector", "residence", *CAPACITY_VALUES]


class FactCube:
    """The rollups of a wish table computed in one aggregation pass.

    ``materialize`` writes the cube as a Parquet table into a new folder under
    the session's shared checkpoint folder and reads it back: the measures
    built from it share one computation, read only the columns they need, and
    a lost executor recomputes from those files, not from the wish table.
    ``release()`` removes that folder once the results are consumed.
    """

    ALL = ("students", "residence_students", "capacity")

    def __init__(self, facts: DataFrame, materialize: bool = True,
                 rollups: tuple[str, ...] = ALL):
        # the per-row terms are computed once per wish, before the grouping
        # sets multiply each row; every aggregate keeps a fixed-width buffer,
        # so Spark plans a hash aggregation (a struct-valued min would force a
        # sort-based one)
        rows = facts.select(
            *CUBE_KEYS, "fact_id", "lat", "lon",
            round_number("round_label").alias("__rn"),
            eligible("tier").alias("__el"),
            F.coalesce(F.col("round_label") == ROUND4_LABEL, F.lit(False)).alias("__r4"))
        sets = {"students": STUDENT_SET, "residence_students": RESIDENCE_STUDENT_SET,
                "capacity": CAPACITY_SET}
        self.rollups = tuple(rollups)
        cube = rows.groupingSets([sets[r] for r in self.rollups], *CUBE_KEYS).agg(
            F.grouping("student").alias("g_student"),
            F.grouping("residence").alias("g_residence"),
            F.max("__rn").alias("r_last"),
            F.max(F.when(F.col("__el"), F.col("__rn"))).alias("r_last_elig"),
            F.bool_or("__el").alias("elig"),
            F.bool_or(F.col("places_total").isNotNull()).alias("with_places"),
            F.bool_or("__r4").alias("round4"),
            F.min("fact_id").alias("first_id"),
            F.sum("lat").alias("lat_sum"), F.count("lat").alias("lat_n"),
            F.sum("lon").alias("lon_sum"), F.count("lon").alias("lon_n"))
        self.path = None
        if materialize:
            # one folder per rollup: each measure's filter on the grouping
            # flags prunes the scan to its own rollup's files
            cube, self.path = stage(cube, "cube", ["g_student", "g_residence"])
        self.table = cube
        self.facts = facts

    def release(self) -> None:
        """Delete the folder this cube wrote (no-op for a lazy cube)."""
        if self.path is None:
            return
        unstage(self.facts, self.path)
        self.path = None

    def _need(self, name: str) -> None:
        if name not in self.rollups:
            raise ValueError(f"this cube was built without the {name} rollup")

    def students(self) -> DataFrame:
        """Same rows as ``student_rollup``."""
        self._need("students")
        t = self.table
        return (t.where((F.col("g_student") == 0) & (F.col("g_residence") == 1)
                        & F.col("student").isNotNull())
                .select(*STUDENT_SET, "r_last", "r_last_elig", "elig", "with_places"))

    def residence_students(self) -> DataFrame:
        """Same rows as ``residence_student_rollup``."""
        self._need("residence_students")
        t = self.table
        return (t.where((F.col("g_student") == 0) & (F.col("g_residence") == 0)
                        & F.col("student").isNotNull() & F.col("year").isNotNull()
                        & F.col("sector").isNotNull() & F.col("residence").isNotNull())
                .select(*RESIDENCE_STUDENT_SET, "round4"))

    def capacity(self) -> DataFrame:
        """Same rows as ``capacity_rollup``."""
        self._need("capacity")
        return (self.table.where(F.col("g_student") == 1)
                .select(*CAPACITY_SET, "first_id", "lat_sum", "lat_n", "lon_sum", "lon_n"))


Source = DataFrame | FactCube


def students_of(src: Source) -> DataFrame:
    return src.students() if isinstance(src, FactCube) else student_rollup(src)


def residence_students_of(src: Source) -> DataFrame:
    return (src.residence_students() if isinstance(src, FactCube)
            else residence_student_rollup(src))


def capacity_of(src: Source) -> DataFrame:
    return src.capacity() if isinstance(src, FactCube) else capacity_rollup(src)


def materialized(src: Source, rollups: tuple[str, ...] = ("students", "capacity")) -> FactCube:
    """A checkpointed cube of ``src`` with the given rollups (``src`` when already a cube)."""
    return src if isinstance(src, FactCube) else FactCube(src, materialize=True,
                                                          rollups=rollups)
