"""Map datasets: banded pressure points per sector, per basin, and their export.

Only the data behind the maps is produced (points, bands, sizes, labels);
drawing is left to the caller.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensio.functions.bands import band_label, band_size
from tensio.functions.nulls import ratio, round_half_up
from tensio.functions.text import ci_in, slugify
from tensio.operators.joins import join_ns, join_small
from tensio.plans import measures as M
from tensio.plans.rollups import Source, materialized

YS = ["year", "sector"]
# Offset, in degrees, between the two points of one sector (per marker-size unit).
POINT_OFFSET = 0.002
TYPE_GROSS = "Brute"
TYPE_ADJ = "Réajustée"


def sector_pressure(facts: Source) -> DataFrame:
    """Both pressures per (year, sector) of the demand table, with centroid and share.

    All six measures come from one checkpointed cube of the wish table.
    """
    facts = materialized(facts)
    d = M.demand_by_sector(facts)
    out = join_ns(d, M.places_offered_by_sector(facts), YS)
    out = join_ns(out, M.last_round_eligible_demand_by_sector(facts), YS)
    out = join_ns(out, M.compl_places_by_sector_value(facts), YS)
    out = join_ns(out, M.sector_centroids(facts), YS)
    conc = M.demand_concentration(facts).select(*YS, "concentration", "concentration_pct")
    out = join_ns(out, conc, YS)
    return out.withColumns({
        "tension_gross": round_half_up(ratio("demand", "places_offered"), 2),
        "tension_adj": M.adjusted_tension(F.col("demand_last_elig"), F.col("places_offered"),
                                          F.col("places_compl")),
    })


def tension_bands_by_sector(facts: Source) -> DataFrame:
    """Gross and adjusted pressure per (year, sector) with their band and marker size."""
    p = sector_pressure(facts)
    return p.select(*YS,
                    "tension_gross", band_label("tension_gross").alias("band_gross"),
                    band_size("tension_gross").alias("size_gross"),
                    "tension_adj", band_label("tension_adj").alias("band_adj"),
                    band_size("tension_adj").alias("size_adj"))


def _points(banded: DataFrame) -> DataFrame:
    """Two rows per sector: the gross point at the centroid, the adjusted one offset."""
    s = F.col("size_gross") + F.col("size_adj")
    gross = F.struct(F.lit(TYPE_GROSS).alias("type"), F.col("lat").alias("lat"),
                     F.col("lon").alias("lon"), F.col("tension_gross").alias("tension"),
                     F.col("band_gross").alias("band"), F.col("size_gross").alias("size"))
    adj = F.struct(F.lit(TYPE_ADJ).alias("type"),
                   (F.col("lat") - POINT_OFFSET * s / 2).alias("lat"),
                   (F.col("lon") + POINT_OFFSET * s / (2 * F.cos(F.radians("lat")))).alias("lon"),
                   F.col("tension_adj").alias("tension"),
                   F.col("band_adj").alias("band"), F.col("size_adj").alias("size"))
    exploded = banded.select(*YS, F.explode(F.array(gross, adj)).alias("p"))
    return exploded.select(
        *YS, "p.type", "p.lat", "p.lon", "p.tension", "p.band", "p.size",
        F.concat(F.col("sector"), F.lit("\n"), F.col("p.tension").cast("string")).alias("label"))


def dual_metric_points(facts: Source) -> DataFrame:
    """Two map points per (year, sector): gross and adjusted pressure, offset apart.

    Sectors without a centroid or without both bands are left out.
    """
    banded = _banded(sector_pressure(facts))
    return _points(banded.where(F.col("band_gross").isNotNull() & F.col("band_adj").isNotNull()))


def _banded(pressure: DataFrame) -> DataFrame:
    """Bands and sizes of both pressures, for sectors with a centroid."""
    banded = pressure.select(*YS, "lat", "lon", "tension_gross", "tension_adj",
                      band_label("tension_gross").alias("band_gross"),
                      band_size("tension_gross").alias("size_gross"),
                      band_label("tension_adj").alias("band_adj"),
                      band_size("tension_adj").alias("size_adj"))
    return banded.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _for_year(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.where(F.col("year") == F.lit(int(year)))


def basin_map_points(facts: Source, sector_ref: DataFrame, year: int | None = None
                     ) -> DataFrame:
    """Map points of ``year`` (every dated year when None) for every basin.

    Both metrics per sector, banded and offset; a sector whose adjusted
    pressure is unknown keeps its gross point. Shares and the concentration
    mean are computed over all years before the year filter. A basin without
    any point has no rows.
    """
    banded = _banded(_for_year(sector_pressure(facts), year))
    pts = _points(banded.where(F.col("year").isNotNull())).where(F.col("band").isNotNull())
    basins = sector_ref.select("sector", "basin")
    return join_small(pts, basins, ["sector"], how="inner").select(
        "basin", *pts.columns)


def sector_map_points(facts: Source, year: int | None = None,
                      sectors: Iterable[str] | None = None, metric: str = "gross") -> DataFrame:
    """One banded, sized point per sector of ``year`` (every dated year when None).

    ``metric`` is ``'gross'`` or ``'adjusted'``; the label carries the sector
    and the metric value.
    """
    col = {"gross": "tension_gross", "adjusted": "tension_adj"}[metric]
    p = _for_year(sector_pressure(facts), year).where(F.col("year").isNotNull())
    if sectors is not None:
        p = p.where(ci_in("sector", list(sectors)))
    else:
        p = p.where(F.col("sector").isNotNull())
    return p.select(
        *YS, "lat", "lon", F.col(col).alias("tension"), band_label(col).alias("band"),
        band_size(col).alias("size"),
        F.concat(F.col("sector"), F.lit("\n"), F.col(col).cast("string")).alias("label"))


def basin_slugs(sector_ref: DataFrame) -> DataFrame:
    """File-safe slug of each basin name."""
    b = sector_ref.select("basin").distinct()
    return b.select("basin", slugify("basin").alias("slug"))


def export_basin_points(facts: Source, sector_ref: DataFrame, year: int | None, path: str,
                        mode: str = "overwrite") -> DataFrame:
    """Write the basin points as one folder per basin slug, with one per year inside.

    Basins without points produce no folder (an empty result still writes
    the table's schema). Returns the points that were written.
    """
    pts = basin_map_points(facts, sector_ref, year)
    slugs = basin_slugs(sector_ref)
    out = join_small(pts, slugs, ["basin"]).withColumnRenamed("slug", "basin_slug")
    out.write.mode(mode).partitionBy("basin_slug", "year").parquet(path)
    return out
