"""Report datasets: the sector, residence and yearly tables and the trend series.

Each report builds one checkpointed ``FactCube`` of the wish table (one scan,
one shuffle) and derives all of its measures from it; a cube can also be
passed in to share it between reports.

Scope rule of the yearly reports: demand, places and complementary places
use the rows of the chosen sectors; last-round demand, stock and renewals use
all rows. Shares and the concentration mean are always computed over all
years and sectors before the report's own year / sector filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensio.functions.nulls import ratio, round_half_up, sum0
from tensio.operators.joins import join_ns
from tensio.plans import measures as M
from tensio.plans.measures import in_sectors
from tensio.plans.rollups import Source, materialized

YS = ["year", "sector"]
YSR = ["year", "sector", "residence"]

SECTOR_TABLE_COLUMNS = [
    "year", "sector", "housing_total", "places_offered", "places_compl", "pct_unreserved",
    "demand", "demand_last", "concentration_pct", "tension_gross", "tension_adj",
    "renewals_confirmed", "pct_of_stock"]
RESIDENCE_TABLE_COLUMNS = [
    "year", "sector", "residence", "places_offered", "places_compl", "pct_unreserved",
    "demand", "demand_last", "tension", "tension_min", "renewals_confirmed", "pct_of_stock"]
YEAR_TABLE_COLUMNS = [
    "year", "housing_total", "places_offered", "places_compl", "pct_unreserved", "demand",
    "demand_last", "tension_gross", "tension_adj", "yoy_places_pct", "yoy_demand_pct",
    "renewals_confirmed", "pct_of_stock"]
SERIES_TYPES = ["demand", "demand_last", "places_offered", "places_compl"]


def _for_year(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.where(F.col("year") == F.lit(int(year)))


def sector_table_report(facts: Source, year: int | None = None,
                        sectors: Iterable[str] | None = None) -> DataFrame:
    """Thirteen-column sector table for ``year`` (every year when None) and the sectors.

    Rows are the sectors with at least one student row that has a places
    total; stock, places, complementary places (distinct non-null values),
    demand, last-round demand, concentration, both pressures and renewals
    attach on (year, sector).
    """
    cube = materialized(facts)
    base = M.active_sectors_by_year(cube, year, sectors).select("year", "sector")
    parts = [
        M.demand_by_sector(cube),
        M.housing_total_by_sector(cube),
        M.places_offered_by_sector(cube),
        M.last_round_demand_by_sector(cube),
        M.demand_concentration(cube).select(*YS, "concentration_pct"),
        M.renewal_rate_by_sector(cube, with_stock=True).select(*YS, "renewals_confirmed", "pct_of_stock"),
        M.compl_places_by_sector_value(cube),
        M.last_round_eligible_demand_by_sector(cube),
    ]
    out = base
    for p in parts:
        out = join_ns(out, _for_year(p, year), YS, null_safe=False)
    out = out.withColumns({
        "tension_gross": round_half_up(ratio("demand", "places_offered"), 2),
        "pct_unreserved": round_half_up(ratio("places_compl", "places_offered") * 100, 2),
        "tension_adj": M.adjusted_tension(F.col("demand_last_elig"), F.col("places_offered"),
                                          F.col("places_compl")),
    })
    return out.select(*SECTOR_TABLE_COLUMNS)


def residence_table_report(facts: Source, year: int | None = None,
                           sectors: Iterable[str] | None = None) -> DataFrame:
    """Twelve-column residence table for ``year`` (every year when None) and the sectors.

    Rows are the residences with a non-null places total; complementary
    places are the residence's first non-null value, last-round demand the
    'Tour 4' students.
    """
    cube = materialized(facts, ("residence_students", "capacity"))
    cap = _for_year(cube.capacity(), year).where(
        F.col("year").isNotNull() & F.col("residence").isNotNull() & in_sectors(sectors))
    places = (cap.where(F.col("places_total").isNotNull())
              .select(*YSR, "places_total").distinct()
              .groupBy(*YSR).agg(sum0("places_total").alias("places_offered")))
    compl = (cap.where(F.col("places_compl").isNotNull()).groupBy(*YSR)
             .agg(F.min_by("places_compl", "first_id").alias("places_compl")))
    stocked = cap.where(F.col("housing_units").isNotNull())
    stock = (stocked.select(*YSR, "housing_units").distinct().groupBy(*YSR)
             .agg(sum0("housing_units").alias("housing_total")))
    ren = (stocked.select(*YSR, "renewals_confirmed", "housing_units").distinct()
           .groupBy(*YSR).agg(sum0("renewals_confirmed").alias("renewals_confirmed")))
    demand = _for_year(M.demand_by_residence(cube), year)
    last = _for_year(M.round4_demand_by_residence(cube), year) \
        .withColumnRenamed("demand_round4", "demand_last")
    out = places
    for p in (demand, last, ren, stock, compl):
        out = join_ns(out, p, YSR, null_safe=False)
    out = out.withColumns({
        "tension": round_half_up(ratio("demand", "places_offered"), 2),
        "tension_min": round_half_up(ratio("demand_last", "places_offered"), 2),
        "pct_unreserved": round_half_up(ratio("places_compl", "places_offered") * 100, 2),
        "pct_of_stock": round_half_up(ratio("renewals_confirmed", "housing_total") * 100, 2),
    })
    return out.select(*RESIDENCE_TABLE_COLUMNS)


def year_table_report(facts: Source, sectors: Iterable[str] | None = None,
                      last_round: str = "eligible") -> DataFrame:
    """Thirteen-column yearly table over the chosen sectors, one row per year with places.

    Places are summed over the first fact row with a places total of each
    residence and sector, complementary places over the first non-null value
    of each residence. With ``last_round='eligible'`` (the table as shown) the
    adjusted pressure uses each student's own last eligible round; with
    ``'all'`` (the table as exported for download) it uses the last-round
    demand of every tier, the ``demand_last`` column of the table itself.
    """
    if last_round not in ("eligible", "all"):
        raise ValueError("last_round is 'eligible' or 'all'")
    adjusting = "demand_last_elig" if last_round == "eligible" else "demand_last"
    cube = materialized(facts)
    cap = cube.capacity().where(F.col("year").isNotNull() & F.col("residence").isNotNull())
    sel = cap.where(in_sectors(sectors))
    places = (sel.where(F.col("places_total").isNotNull()).groupBy(*YSR)
              .agg(F.min_by("places_total", "first_id").alias("places_total"))
              .groupBy("year").agg(sum0("places_total").alias("places_offered")))
    compl = (sel.where(F.col("places_compl").isNotNull()).groupBy("year", "residence")
             .agg(F.min_by("places_compl", "first_id").alias("places_compl"))
             .groupBy("year").agg(sum0("places_compl").alias("places_compl")))
    housing = M.housing_and_renewals_of(
        cap.where(F.col("sector").isNotNull() & F.col("housing_units").isNotNull()))
    last = (M.last_round_demand_by_sector(cube).groupBy("year")
            .agg(F.sum("demand_last").cast("bigint").alias("demand_last")))
    out = places
    for part in (housing, M.demand_by_year(cube, sectors), last, compl,
                 M.last_round_eligible_demand_by_year(cube)):
        out = join_ns(out, part, ["year"], null_safe=False)
    # one row per year: the ordered window for the change columns is tiny
    w = Window.orderBy("year")
    out = out.withColumns({
        "tension_gross": round_half_up(ratio("demand", "places_offered"), 2),
        "tension_adj": M.adjusted_tension(F.col(adjusting), F.col("places_offered"),
                                          F.col("places_compl")),
        "yoy_demand_pct": round_half_up((ratio("demand", F.lag("demand").over(w)) - 1) * 100, 1),
        "yoy_places_pct": round_half_up(
            (ratio("places_offered", F.lag("places_offered").over(w)) - 1) * 100, 1),
        "pct_unreserved": round_half_up(ratio("places_compl", "places_offered") * 100, 2),
    })
    return out.select(*YEAR_TABLE_COLUMNS)


def _series_wide(src: Source, sectors: Iterable[str] | None) -> DataFrame:
    """Series measures per non-null year (the years of any of the four series)."""
    parts = [
        M.demand_by_year(src, sectors),
        M.last_round_demand_by_sector(src).groupBy("year")
        .agg(F.sum("demand_last").cast("bigint").alias("demand_last")),
        M.places_offered_first_by_year(src, sectors),
        M.compl_places_by_residence_value(src, sectors),
    ]
    out = parts[0].where(F.col("year").isNotNull())
    for p in parts[1:]:
        out = out.join(p.where(F.col("year").isNotNull()), ["year"], "full")
    out = out.join(M.last_round_eligible_demand_by_year(src), ["year"], "left")
    return out.select("year", *[F.col(c).cast("double").alias(c) for c in SERIES_TYPES],
                      "demand_last_elig")


def _rescaled(wide: DataFrame) -> DataFrame:
    """Both pressures per year and their rescaling onto the axis of the count series."""
    out = wide.withColumns({
        "tension_gross": round_half_up(ratio("demand", "places_offered"), 2),
        "tension_adj": M.adjusted_tension(F.col("demand_last_elig"), F.col("places_offered"),
                                          F.col("places_compl")),
    })
    # one row per year: the maxima are small global windows
    everything = Window.partitionBy()
    max_y = F.max(F.greatest(*[F.col(c) for c in SERIES_TYPES])).over(everything)
    max_t = F.max(F.greatest("tension_gross", "tension_adj")).over(everything)
    return out.withColumns({
        "scaled_gross": ratio(F.col("tension_gross") * max_y, max_t),
        "scaled_adj": ratio(F.col("tension_adj") * max_y, max_t),
    })


def year_series_long(facts: Source, sectors: Iterable[str] | None = None) -> DataFrame:
    """Yearly chart series over the chosen sectors: one row per (year, type) with the value as a double."""
    wide = _series_wide(materialized(facts), sectors)
    return wide.unpivot(["year"], SERIES_TYPES, "type", "value").select(
        "year", "type", F.col("value").cast("double").alias("value"))


def year_series_rescaled(facts: Source) -> DataFrame:
    """Yearly gross and adjusted pressure, rescaled onto the count-series axis."""
    return _rescaled(_series_wide(materialized(facts), None)).select(
        "year", "tension_gross", "tension_adj", "scaled_gross", "scaled_adj")


def year_series_report(facts: Source, sectors: Iterable[str] | None = None) -> DataFrame:
    """Trend-chart dataset over the chosen sectors: wide measures plus rescaled pressures."""
    r = _rescaled(_series_wide(materialized(facts), sectors))
    return r.select("year", "places_offered", "demand", "places_compl", "demand_last_elig",
                    "demand_last", "tension_adj", "tension_gross", "scaled_gross", "scaled_adj")
