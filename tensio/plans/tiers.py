"""Social-tier breakdowns for one year and a sector set."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensio.functions.nulls import ratio, round_half_up
from tensio.functions.text import ci_in
from tensio.operators.joins import join_ns
from tensio.operators.staging import stage
from tensio.plans.measures import in_sectors
from tensio.plans.rollups import FactCube, Source, tier_key

# Tier display order of the distribution chart; other tiers follow by text.
TIER_ORDER = ["0 Bis", "1", "2", "3", "4", "5", "6", "7", "Non-boursiers", "Hors Barème"]
NON_SCHOLAR = "non_scholar"
NON_SCHOLAR_LABEL = "Non-boursiers"
TOTAL_TIER = "total"
TOTAL_SECTOR = "Total"


def _student_tiers(src: Source, year: int) -> DataFrame:
    """Per (year, sector, student) of ``year``: the best tier key of the student's rows.

    Read from the wish table itself (the year filter reaches the scan).
    """
    facts = src.facts if isinstance(src, FactCube) else src
    return (facts.where((F.col("year") == F.lit(int(year))) & F.col("student").isNotNull())
            .groupBy("year", "sector", "student")
            .agg(F.min(F.when(F.col("tier").isNotNull(), tier_key("tier"))).alias("best_tier")))


def _year_sectors(df: DataFrame, year: int, sectors: Iterable[str] | None) -> DataFrame:
    return df.where((F.col("year") == F.lit(int(year))) & in_sectors(sectors))


def student_best_tier(src: Source, year: int, sectors: Iterable[str] | None = None
                      ) -> DataFrame:
    """Each student of the year once, with the highest numeric tier and its sector.

    Tiers without a number ('0 Bis', 'Hors Barème', '') rank last; ties go to
    the smallest sector, then the smallest tier text. The choice is a ``min``
    over an ordering key, first per (year, sector, student), then per
    student: partial aggregations, so a student with very many rows never
    gathers them in one task.
    """
    return _best_of(_year_sectors(_student_tiers(src, year), year, sectors))


def _best_of(students: DataFrame) -> DataFrame:
    """``student_best_tier`` over a per-(year, sector, student) tier rollup."""
    rows = students.where(F.col("best_tier").isNotNull())
    key = F.struct(F.col("best_tier.k0").alias("k0"), F.col("best_tier.k1").alias("k1"),
                   F.col("sector").alias("sector"), F.col("best_tier.tier").alias("tier"))
    best = rows.groupBy("student").agg(F.min(key).alias("__best"))
    return best.select("student", F.col("__best.sector").alias("sector"),
                       F.col("__best.tier").alias("tier"))


def tier_matrix(facts: Source, year: int, sectors: Iterable[str] | None = None
                ) -> DataFrame:
    """Students per sector and tier in long form, with non-scholar, totals and a Total row.

    Missing (sector, tier) combinations of the observed sectors and tiers are
    0. ``non_scholar`` is the sector's distinct students minus its tier
    counts, at least 0; tier ``total`` sums a sector's tiers and non_scholar;
    sector ``Total`` sums every tier over the sectors.
    """
    students = _year_sectors(_student_tiers(facts, year), year, sectors)
    best = _best_of(students)
    counts = best.groupBy("sector", "tier").agg(F.count(F.lit(1)).alias("students"))
    # complete the grid: the counts table has one row per (sector, tier), a
    # few dozen rows, so the set of observed tiers is a small global window
    # that every sector then explodes
    all_tiers = F.array_sort(F.collect_set("tier").over(Window.partitionBy()))
    grid = (counts.select("sector", all_tiers.alias("__tiers")).distinct()
            .select("sector", F.explode("__tiers").alias("tier")))
    filled = (join_ns(grid, counts, ["sector", "tier"], null_safe=False)
              .withColumn("students", F.coalesce("students", F.lit(0)).cast("bigint")))

    # distinct students per sector: rows of the same per-student rollup, so the
    # wish table is scanned and shuffled once for both uses
    per_sector = students.groupBy("sector").agg(F.count(F.lit(1)).alias("__distinct"))
    tier_sum = filled.groupBy("sector").agg(F.sum("students").alias("__tiers"))
    ns = join_ns(tier_sum, per_sector, ["sector"], null_safe=False).select(
        "sector", F.lit(NON_SCHOLAR).alias("tier"),
        F.greatest(F.coalesce(F.col("__distinct"), F.lit(0)) - F.col("__tiers"), F.lit(0))
        .cast("bigint").alias("students"))
    body = filled.unionByName(ns)
    totals = body.groupBy("sector").agg(F.sum("students").cast("bigint").alias("students")) \
        .withColumn("tier", F.lit(TOTAL_TIER))
    body = body.unionByName(totals)
    grand = body.groupBy("tier").agg(F.sum("students").cast("bigint").alias("students")) \
        .withColumn("sector", F.lit(TOTAL_SECTOR))
    return body.unionByName(grand).select("sector", "tier", "students")


def tier_share(facts: Source, year: int, sectors: Iterable[str] | None = None) -> DataFrame:
    """Share of each tier among the students of the sectors, in display order."""
    m = tier_matrix(facts, year, sectors).where(
        (F.col("sector") != TOTAL_SECTOR) & (F.col("tier") != TOTAL_TIER))
    label = F.when(F.col("tier") == NON_SCHOLAR, F.lit(NON_SCHOLAR_LABEL)).otherwise(F.col("tier"))
    per_tier = (m.groupBy(label.alias("tier")).agg(F.sum("students").cast("bigint")
                                                   .alias("students"))
                .where(F.col("students") > 0))
    # one row per tier: the share's denominator is a small global window
    pct = round_half_up(ratio("students", F.sum("students").over(Window.partitionBy())) * 100, 1)
    fixed = F.create_map(*[x for i, t in enumerate(TIER_ORDER) for x in (F.lit(t), F.lit(i + 1))])
    with_pct = per_tier.withColumn("pct", pct).withColumn("__fixed", fixed[F.col("tier")])
    rank_other = F.dense_rank().over(
        Window.partitionBy(F.col("__fixed").isNull()).orderBy("tier"))
    return with_pct.select(
        "tier", "students", "pct",
        F.coalesce("__fixed", F.lit(len(TIER_ORDER)) + rank_other).cast("int").alias("ord"))


def tier_table(facts: Source, year: int, sectors: Iterable[str] | None = None
               ) -> DataFrame:
    """The tier matrix in wide form: one row per sector, one column per tier.

    Columns are the tiers in display order that occur in the year, then
    non_scholar and total. The matrix is staged, as its tiers (a handful of
    values) are read before they become columns.
    """
    long, _ = stage(tier_matrix(facts, year, sectors), "tier-matrix")
    seen = {r[0] for r in long.select("tier").distinct().collect()}
    tiers = [t for t in TIER_ORDER if t in seen] + sorted(
        t for t in seen if t not in TIER_ORDER and t not in (NON_SCHOLAR, TOTAL_TIER))
    cols = tiers + [NON_SCHOLAR, TOTAL_TIER]
    wide = long.groupBy("sector").pivot("tier", cols).agg(F.sum("students"))
    order = F.when(F.col("sector") == TOTAL_SECTOR, F.lit(1)).otherwise(F.lit(0))
    return wide.na.fill(0, subset=cols).orderBy(order, "sector")
