"""Which boundary area holds a point, and the demand of each area.

A point lies in an area if a line from it to the east crosses the area's outline
an odd number of times; this also holds for areas with holes or several parts.
The outlines are cut into edges, and edges are filed by bands of latitude, so a
point meets only the edges of its own band instead of every area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensio.operators.joins import join_ns

# height of a band in degrees
BAND = 0.05
RINGS = "array<array<array<double>>>"
AREA = ["file_name", "code", "nom"]


def _band(latitude: Column) -> Column:
    return F.floor(latitude / BAND)


def outline_edges(features: DataFrame) -> DataFrame:
    """One row per edge and band: the area, ``band`` and the ends ``x1, y1, x2, y2``. Level edges are left out."""
    single = F.from_json("geometry", f"coordinates {RINGS}")["coordinates"]
    several = F.flatten(F.from_json("geometry", f"coordinates array<{RINGS}>")["coordinates"])
    rings = features.select(*AREA, F.xxhash64("file_name", "geometry").alias("shape"), F.explode(
        F.when(F.col("geometry_type") == "Polygon", single).when(F.col("geometry_type") == "MultiPolygon", several)).alias("ring"))
    ends = F.transform(F.slice("ring", F.lit(2), F.greatest(F.size("ring") - 1, F.lit(0))), lambda end, i: F.struct(
        F.get("ring", i).alias("a"), end.alias("b")))
    edges = rings.select(*AREA, "shape", F.explode(ends).alias("e")).select(
        *AREA, "shape", *[F.get(f"e.{end}", F.lit(axis)).alias(name) for end, axis, name in (
            ("a", 0, "x1"), ("a", 1, "y1"), ("b", 0, "x2"), ("b", 1, "y2"))]).where("y1 <> y2")
    return edges.withColumn("band", F.explode(F.sequence(_band(F.least("y1", "y2")), _band(F.greatest("y1", "y2")))))


def areas_of_points(points: DataFrame, features: DataFrame) -> DataFrame:
    """``lat``, ``lon`` and the area of each distinct point that lies in one.

    Where areas overlap, the first by file and code is taken. ``features`` are
    the rows of ``boundary_features``.
    """
    distinct = points.select("lat", "lon").where("lat is not null and lon is not null").distinct()
    met = distinct.withColumn("band", _band(F.col("lat"))).join(outline_edges(features), "band")
    crossed = ((F.col("y1") > F.col("lat")) != (F.col("y2") > F.col("lat"))) & (
        F.col("lon") < F.col("x1") + (F.col("x2") - F.col("x1")) * (F.col("lat") - F.col("y1")) / (F.col("y2") - F.col("y1")))
    inside = met.where(crossed).groupBy("lat", "lon", *AREA, "shape").agg(F.count("*").alias("n")).where("n % 2 = 1")
    return inside.groupBy("lat", "lon").agg(F.min(F.struct(*AREA)).alias("area")).select("lat", "lon", "area.*")


def demand_by_area(facts: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct requesting students per year and boundary area of their sector's centre.

    Students whose sector has no centre, or one outside all areas, are counted
    with a null area.
    """
    asked = facts.where(F.col("student").isNotNull()).select("year", "student", "lat", "lon").distinct()
    placed = join_ns(asked, areas_of_points(asked, features), ["lat", "lon"], null_safe=False)
    return placed.select("year", *AREA, "student").distinct().groupBy("year", *AREA).agg(F.count("*").alias("demand"))
