"""Demand, capacity and pressure measures of the enriched wish table.

All measures read the wish table through the rollups of
``tensio.plans.rollups``; see there for why that keeps every shuffle
skew-safe. Rules shared by all measures:

* a null year or null sector is a group of its own wherever the key is kept;
* measures attached to another measure's rows use null-safe key matching;
* ratios with a zero or null denominator are null; rounding is half-up on
  the exact decimal value (``tensio.functions.nulls``).

Functions taking ``sectors`` restrict the rows to a user sector set matched
without regard to case; ``None`` means every sector.

Each measure takes either the wish table or a ``FactCube`` of it; reports
pass one materialised cube to all their measures.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensio.functions.nulls import ratio, round_half_up, sum0
from tensio.functions.text import ci_in
from tensio.operators.joins import join_ns
from tensio.plans.rollups import (Source, capacity_of, eligible, residence_students_of,
                                  students_of)

YS = ["year", "sector"]
YSR = ["year", "sector", "residence"]


def in_sectors(sectors: Iterable[str] | None):
    if sectors is None:
        return F.col("sector").isNotNull()
    return ci_in("sector", list(sectors))


def _last_round_count(rollup: DataFrame, round_col: str, keys: Sequence[str],
                      name: str) -> DataFrame:
    """Students whose own last round equals the group's last round, per group.

    A student appears in the group's highest round exactly when their own
    highest round in the group equals it, so counting students per (group,
    round) and keeping the highest round gives the distinct count without a
    window over the group.
    """
    per_round = (rollup.where(F.col(round_col).isNotNull())
                 .groupBy(*keys, round_col).agg(F.count(F.lit(1)).alias("__n")))
    return per_round.groupBy(*keys).agg(
        F.max_by("__n", round_col).cast("bigint").alias(name))


# --------------------------------------------------------------------------- demand

def demand_by_sector(facts: Source) -> DataFrame:
    """Distinct students per (year, sector) and the sector's share of its year's demand."""
    demand = (students_of(facts).where(F.col("sector").isNotNull())
              .groupBy(*YS).agg(F.count(F.lit(1)).alias("demand")))
    # one row per (year, sector): the window holds a year's sectors only
    share = ratio("demand", F.sum("demand").over(Window.partitionBy("year")))
    return demand.withColumn("demand_share", round_half_up(share, 4))


def eligible_demand_by_sector(facts: Source) -> DataFrame:
    """Distinct students with an eligible tier per (year, sector)."""
    return (students_of(facts).where(F.col("sector").isNotNull() & F.col("elig"))
            .groupBy(*YS).agg(F.count(F.lit(1)).alias("demand_elig")))


def last_round_demand_by_sector(facts: Source) -> DataFrame:
    """Distinct students in the last round held in their (year, sector)."""
    return _last_round_count(students_of(facts), "r_last", YS, "demand_last")


def last_round_eligible_demand_by_sector(facts: Source) -> DataFrame:
    """Distinct eligible students in the last round held among eligible rows, per (year, sector)."""
    return _last_round_count(students_of(facts), "r_last_elig", YS, "demand_last_elig")


def demand_by_year(facts: Source, sectors: Iterable[str] | None = None) -> DataFrame:
    """Distinct (sector, student) pairs per year; a student in two sectors counts twice."""
    return (students_of(facts).where(in_sectors(sectors))
            .groupBy("year").agg(F.count(F.lit(1)).alias("demand")))


def last_round_eligible_demand_by_year(facts: Source) -> DataFrame:
    """Per year, eligible students in their own last round, once per sector.

    For each (year, student) the sectors whose eligible last round equals the
    student's highest eligible round in the year are counted (a null sector
    counting as a value).
    """
    per_student = _last_round_count(students_of(facts), "r_last_elig",
                                    ["year", "student"], "__pairs")
    return per_student.groupBy("year").agg(F.sum("__pairs").cast("bigint")
                                           .alias("demand_last_elig"))


def shared_demand_by_sector_pair(facts: Source) -> DataFrame:
    """Students who request in both of two sectors in one year, per pair of sectors.

    A student's sectors form a short list (there are few sectors), and its
    pairs are counted; no two students meet.
    """
    sectors = (students_of(facts).where(F.col("sector").isNotNull()).groupBy("year", "student")
               .agg(F.array_sort(F.collect_set("sector")).alias("all")).where(F.size("all") > 1))
    first = sectors.select("year", "all", F.posexplode("all").alias("at", "sector_a"))
    pairs = first.select("year", "sector_a", F.explode(
        F.slice("all", F.col("at") + 2, F.size("all"))).alias("sector_b"))
    return pairs.groupBy("year", "sector_a", "sector_b").agg(F.count(F.lit(1)).alias("students"))


def demand_without_renewals(facts: Source, confirmed: DataFrame) -> DataFrame:
    """Demand and pressure per (year, sector) without students who keep a room.

    ``confirmed`` has a row (``year``, ``student``) for each confirmed renewal,
    in any residence; repeats count once and a null year matches nothing.
    """
    kept = (confirmed.where(F.col("year").isNotNull() & F.col("student").isNotNull())
            .select("year", "student").distinct().withColumn("__kept", F.lit(1)))
    students = students_of(facts).where(F.col("sector").isNotNull()).select(*YS, "student")
    demand = students.join(kept, ["year", "student"], "left").groupBy(*YS).agg(
        F.count(F.lit(1)).alias("demand"), F.count("__kept").alias("demand_renewed"))
    out = join_ns(demand.withColumn("demand_open", F.col("demand") - F.col("demand_renewed")),
                  places_offered_by_sector(facts), YS)
    return out.select(*YS, "demand", "demand_renewed", "demand_open", "places_offered",
                      round_half_up(ratio("demand_open", "places_offered"), 2).alias("tension_open"))


def approx_demand_by_sector(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct students per (year, sector).

    Keeps a fixed-size sketch per group instead of the student set, for
    tables where even the (year, sector, student) rollup is too large.
    """
    return (facts.where(F.col("sector").isNotNull() & F.col("student").isNotNull())
            .groupBy(*YS).agg(F.approx_count_distinct("student", rsd).cast("bigint")
                              .alias("demand_approx")))


def active_sectors(facts: Source, year: int, sectors: Iterable[str] | None = None
                   ) -> DataFrame:
    """Sectors of ``year`` with a student row that has a places total, and their students."""
    sr = students_of(facts)
    return (sr.where((F.col("year") == F.lit(int(year))) & in_sectors(sectors)
                     & F.col("with_places"))
            .groupBy("sector").agg(F.count(F.lit(1)).alias("n_students")))


def active_sectors_by_year(facts: Source, year: int | None = None,
                           sectors: Iterable[str] | None = None) -> DataFrame:
    """``active_sectors`` keyed by (year, sector), for one year or every non-null year."""
    sr = students_of(facts).where(F.col("year").isNotNull())
    if year is not None:
        sr = sr.where(F.col("year") == F.lit(int(year)))
    return (sr.where(in_sectors(sectors) & F.col("with_places"))
            .groupBy("year", "sector").agg(F.count(F.lit(1)).alias("n_students")))


# --------------------------------------------------------------------------- capacity

def _distinct_sum(cap: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the distinct (keys + residence-level tuple) rows."""
    d = cap.select(*keys, value).distinct()
    return d.groupBy(*[k for k in keys if k != "residence"]).agg(sum0(value).alias(name))


def housing_total_by_sector(facts: Source) -> DataFrame:
    """Housing stock per (year, sector), each residence's stock value counted once."""
    cap = capacity_of(facts).where(F.col("sector").isNotNull())
    return _distinct_sum(cap, YSR, "housing_units", "housing_total")


def places_offered_by_sector(facts: Source) -> DataFrame:
    """Places offered per (year, sector), each residence's total counted once."""
    cap = capacity_of(facts).where(F.col("sector").isNotNull())
    return _distinct_sum(cap, YSR, "places_total", "places_offered")


def compl_places_by_sector_value(facts: Source) -> DataFrame:
    """Complementary places per (year, sector): sum of the distinct non-null values, residence ignored.

    Two residences with equal values count once.
    """
    cap = capacity_of(facts).where(F.col("sector").isNotNull() & F.col("places_compl").isNotNull())
    d = cap.select("year", "sector", "places_compl").distinct()
    return d.groupBy(*YS).agg(F.sum("places_compl").alias("places_compl"))


def sector_centroids(facts: Source) -> DataFrame:
    """Mean latitude and longitude of the rows of each (year, sector)."""
    cap = capacity_of(facts).where(F.col("sector").isNotNull())
    return cap.groupBy(*YS).agg(
        ratio(F.sum("lat_sum"), F.sum("lat_n")).alias("lat"),
        ratio(F.sum("lon_sum"), F.sum("lon_n")).alias("lon"))


def _renewals(cap: DataFrame, keys: Sequence[str]) -> DataFrame:
    d = cap.select(*keys, "residence", "renewals_confirmed", "housing_units").distinct()
    return d.groupBy(*keys).agg(sum0("renewals_confirmed").alias("renewals_confirmed"))


def renewal_rate_by_sector(facts: Source, with_stock: bool = False) -> DataFrame:
    """Confirmed renewals per (year, sector) and their percent of the housing stock.

    ``with_stock`` leaves out rows without a stock value, so that a residence
    that has rows with and without one counts its renewals once.
    """
    cap = capacity_of(facts).where(F.col("sector").isNotNull())
    if with_stock:
        cap = cap.where(F.col("housing_units").isNotNull())
    ren = _renewals(cap, YS)
    stock = _distinct_sum(cap, YSR, "housing_units", "housing_total")
    out = join_ns(ren, stock, YS)
    return out.withColumn("pct_of_stock",
                          round_half_up(ratio("renewals_confirmed", "housing_total") * 100, 2))


def housing_and_renewals_by_year(facts: Source) -> DataFrame:
    """Housing stock, confirmed renewals and renewals as percent of stock, per year."""
    return housing_and_renewals_of(capacity_of(facts))


def housing_and_renewals_of(cap: DataFrame) -> DataFrame:
    """``housing_and_renewals_by_year`` over the rows of a capacity rollup."""
    stock = _distinct_sum(cap, ["year", "sector", "residence"], "housing_units", "housing_total")
    stock = stock.groupBy("year").agg(F.sum("housing_total").alias("housing_total"))
    ren = _renewals(cap, ["year", "sector"]).groupBy("year").agg(
        F.sum("renewals_confirmed").alias("renewals_confirmed"))
    out = join_ns(stock, ren, ["year"])
    return out.withColumn("pct_of_stock",
                          round_half_up(ratio("renewals_confirmed", "housing_total") * 100, 2))


def places_offered_first_by_year(facts: Source, sectors: Iterable[str] | None = None) -> DataFrame:
    """Places offered per year: each residence and sector counts with its first row that has a places total."""
    cap = capacity_of(facts).where(in_sectors(sectors) & F.col("places_total").isNotNull())
    first = cap.groupBy(*YSR).agg(F.min_by("places_total", "first_id").alias("places_total"))
    return first.groupBy("year").agg(sum0("places_total").alias("places_offered"))


def compl_places_by_residence_value(facts: Source, sectors: Iterable[str] | None = None
                                    ) -> DataFrame:
    """Complementary places per year: sum of distinct values per residence and sector."""
    cap = capacity_of(facts).where(in_sectors(sectors))
    d = cap.select(*YSR, "places_compl").distinct()
    return d.groupBy("year").agg(sum0("places_compl").alias("places_compl"))


def compl_places_first_per_residence(facts: Source, sectors: Iterable[str] | None = None
                                     ) -> DataFrame:
    """Complementary places per year, one value per residence from its first fact row."""
    cap = capacity_of(facts).where(in_sectors(sectors))
    first = cap.groupBy("year", "residence").agg(
        F.min_by("places_compl", "first_id").alias("places_compl"))
    return first.groupBy("year").agg(sum0("places_compl").alias("places_compl"))


# --------------------------------------------------------------------------- pressure

def gross_tension_by_sector(facts: Source) -> DataFrame:
    """Distinct requesting students over places offered, per (year, sector)."""
    d = demand_by_sector(facts).select(*YS, "demand")
    out = join_ns(d, places_offered_by_sector(facts), YS)
    return out.withColumn("tension_gross", round_half_up(ratio("demand", "places_offered"), 2))


def adjusted_tension(last_elig, offered, compl):
    """(last-round eligible demand + reserved places) / places offered, 2 decimals."""
    return round_half_up(ratio(last_elig + offered - compl, offered), 2)


def adjusted_tension_by_sector(facts: Source) -> DataFrame:
    """Adjusted pressure per (year, sector) of the demand table."""
    base = demand_by_sector(facts).select(*YS)
    out = join_ns(base, last_round_eligible_demand_by_sector(facts), YS)
    out = join_ns(out, places_offered_by_sector(facts), YS)
    out = join_ns(out, compl_places_by_sector_value(facts), YS)
    return out.withColumn("tension_adj", adjusted_tension(
        F.col("demand_last_elig"), F.col("places_offered"), F.col("places_compl")))


def demand_concentration(facts: Source) -> DataFrame:
    """Sector share of demand relative to the mean share over all years and sectors."""
    d = demand_by_sector(facts).select(*YS, "demand_share")
    # the demand table has one row per (year, sector); its mean is a small global window
    mean_share = F.avg("demand_share").over(Window.partitionBy())
    return d.select(*YS, "demand_share",
                    round_half_up(ratio("demand_share", mean_share), 2).alias("concentration"),
                    round_half_up(F.col("demand_share") * 100, 2).alias("concentration_pct"))


def unreserved_share_by_sector(facts: Source) -> DataFrame:
    """Percent of offered places left for the complementary phase, per (year, sector)."""
    out = join_ns(places_offered_by_sector(facts), compl_places_by_sector_value(facts), YS)
    return out.select(*YS, "places_compl", "places_offered",
                      round_half_up(ratio("places_compl", "places_offered") * 100, 2)
                      .alias("pct_unreserved"))


# --------------------------------------------------------------------------- residences

def demand_by_residence(facts: Source) -> DataFrame:
    """Distinct students per (year, sector, residence)."""
    return (residence_students_of(facts).groupBy(*YSR)
            .agg(F.count(F.lit(1)).alias("demand")))


def round4_demand_by_residence(facts: Source) -> DataFrame:
    """Distinct students with a 'Tour 4' row per (year, sector, residence)."""
    return (residence_students_of(facts).where(F.col("round4")).groupBy(*YSR)
            .agg(F.count(F.lit(1)).alias("demand_round4")))


def residence_places(facts: Source) -> DataFrame:
    """Places per (year, sector, residence): sum of the distinct non-null totals."""
    cap = capacity_of(facts).where(F.col("year").isNotNull() & F.col("sector").isNotNull()
                                       & F.col("residence").isNotNull())
    d = cap.select(*YSR, "places_total").distinct()
    return d.groupBy(*YSR).agg(sum0("places_total").alias("places"))


def residence_tension(facts: Source) -> DataFrame:
    """Students over places, and round-4 students over places, per residence and year."""
    out = join_ns(demand_by_residence(facts), residence_places(facts), YSR, null_safe=False)
    out = join_ns(out, round4_demand_by_residence(facts), YSR, null_safe=False)
    return out.select(*YSR, "places", "demand", "demand_round4",
                      round_half_up(ratio("demand", "places"), 2).alias("tension"),
                      round_half_up(ratio("demand_round4", "places"), 2).alias("tension_min"))


def top_residences_by_tension(facts: Source, k: int = 10, sectors: Iterable[str] | None = None) -> DataFrame:
    """The ``k`` residences of the chosen sectors with the highest pressure in each year.

    Null pressure ranks last; ties go to the smaller sector, then residence.
    The window runs over the residence table (one row per residence-year).
    """
    rt = residence_tension(facts).where(in_sectors(sectors))
    order = Window.partitionBy("year").orderBy(F.desc_nulls_last("tension"),
                                               F.asc("sector"), F.asc("residence"))
    ranked = rt.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "year", "rank", "sector", "residence", "places", "demand", "tension")


# --------------------------------------------------------------------------- years

def yearly_change(facts: Source) -> DataFrame:
    """Year-over-year percent change of demand and places offered."""
    demand = demand_by_year(facts).where(F.col("year").isNotNull())
    cap = capacity_of(facts).where(F.col("sector").isNotNull() & F.col("year").isNotNull())
    places = _distinct_sum(cap, YSR, "places_total", "places_offered").groupBy("year").agg(
        F.sum("places_offered").alias("places_offered"))
    out = demand.join(places, ["year"], "full")
    # one row per year: the ordered window is tiny
    w = Window.orderBy("year")
    return out.select(
        "year", "demand", "places_offered",
        round_half_up((ratio("demand", F.lag("demand").over(w)) - 1) * 100, 1)
        .alias("yoy_demand_pct"),
        round_half_up((ratio("places_offered", F.lag("places_offered").over(w)) - 1) * 100, 1)
        .alias("yoy_places_pct"))


# --------------------------------------------------------------------------- filters

def available_years(facts: DataFrame) -> DataFrame:
    """Distinct non-null years; ``is_default`` marks the smallest."""
    years = facts.select("year").where(F.col("year").isNotNull()).distinct()
    return years.withColumn("is_default",
                            F.col("year") == F.min("year").over(Window.partitionBy()))


def default_year(facts: DataFrame) -> int | None:
    """The default report year: the smallest year present (a scalar read on the driver)."""
    row = facts.where(F.col("year").isNotNull()).agg(F.min("year")).first()
    return None if row is None else row[0]


def facts_sector_filter(facts: DataFrame, year, sectors: Iterable[str]) -> DataFrame:
    """Fact rows of ``year`` whose sector matches ``sectors`` without regard to case."""
    y = int(float(year)) if isinstance(year, str) else int(year)
    return (facts.where((F.col("year") == F.lit(y)) & ci_in("sector", list(sectors)))
            .select("fact_id", "year", "sector"))


def tier_eligibility_filter(facts: DataFrame) -> DataFrame:
    """Fact rows whose tier counts as eligible for last-round demand."""
    return facts.where(eligible("tier")).select("fact_id", "tier")

