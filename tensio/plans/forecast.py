"""Next year's demand and pressure per residence, from the trend of past years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensio.functions.nulls import ratio
from tensio.plans import measures as M
from tensio.plans.rollups import Source, materialized

SITE = ["sector", "residence"]


def median(values: Column) -> Column:
    """Middle value of an array of numbers, or the mean of the middle two; null for an empty one."""
    ordered, size = F.array_sort(values), F.size(values)
    low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2


def residence_pressure_forecast(facts: Source) -> DataFrame:
    """Expected demand, its range and the pressure of each residence in the year after the last.

    The trend is the median of the slopes between all pairs of years with
    demand, so a single odd year barely moves it. The range adds the largest
    deviations of past years. Places are those of the latest year that has any.
    """
    cube = materialized(facts, ("residence_students", "capacity"))
    known = M.residence_tension(cube).select("year", *SITE, F.col("demand").cast("double").alias("d"), "places")
    # a residence has one point a year, so its arrays stay short
    points = known.groupBy(*SITE).agg(
        F.collect_list(F.struct(F.col("year").alias("y"), "d")).alias("points"),
        F.max_by("places", F.when(F.col("places") > 0, F.col("year"))).alias("places"))
    slopes = F.flatten(F.transform("points", lambda a: F.transform(
        F.filter("points", lambda b: b["y"] > a["y"]), lambda b: (b["d"] - a["d"]) / (b["y"] - a["y"]))))
    sloped = points.withColumn("slope", F.coalesce(median(slopes), F.lit(0.0)))
    levelled = sloped.withColumn("level", median(F.transform("points", lambda p: p["d"] - F.col("slope") * p["y"])))
    off = F.transform("points", lambda p: p["d"] - (F.col("level") + F.col("slope") * p["y"]))
    year = F.lit((known.agg(F.max("year")).first()[0] or 0) + 1)
    line = F.col("level") + F.col("slope") * year

    def shown(value: Column) -> Column:
        return F.round(F.greatest(value, F.lit(0.0)), 6)

    return levelled.select(
        *SITE, year.cast("int").alias("year"), shown(line).alias("demand_expected"), shown(line + F.array_min(off)).alias("demand_low"),
        shown(line + F.array_max(off)).alias("demand_high"), "places").withColumn("tension_expected", ratio("demand_expected", "places"))
