"""The reports of every basin, each over the sectors of that basin only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensio.functions.text import slugify
from tensio.plans import measures as M
from tensio.plans import reports
from tensio.plans.rollups import FactCube
from tensio.sources.sinks import write_table

TOP_COLUMNS = ["basin", "year", "rank", "sector", "residence", "places", "demand", "tension"]


def _of_basins(df: DataFrame, sector_ref: DataFrame) -> DataFrame:
    """Rows of ``df`` with the basin of their sector, matched without regard to case."""
    basins = sector_ref.select(F.lower("sector").alias("__sector"), "basin").distinct()
    return df.withColumn("__sector", F.lower("sector")).join(basins, "__sector").drop("__sector")


def basin_reports(facts: DataFrame, sector_ref: DataFrame, out: str, k: int = 10) -> DataFrame:
    """Write each basin's reports below ``out`` and return its ``k`` residences under most pressure per year.

    Writes ``top_residences``, ``sector_table``, ``residence_table``,
    ``year_table`` and ``year_series``, each with one folder per basin
    (``basin_slug=...``), for all years. Sectors without a basin are left out.
    """
    spark = facts.sparkSession
    cube = FactCube(facts)

    def written(df: DataFrame, name: str) -> DataFrame:
        slugged = df.withColumn("basin_slug", slugify("basin"))
        write_table(slugged, f"{out}/{name}", ["basin_slug"])
        return spark.read.schema(slugged.schema).parquet(f"{out}/{name}").select(*df.columns)

    # ranking within the basin, so the first ten of a basin don't depend on the others
    order = Window.partitionBy("basin", "year").orderBy(F.desc_nulls_last("tension"), "sector", "residence")
    ranked = _of_basins(M.residence_tension(cube), sector_ref).withColumn("rank", F.row_number().over(order))
    top = written(ranked.where(F.col("rank") <= k).select(*TOP_COLUMNS), "top_residences")
    # a row of these two tables depends on its own sector only
    written(_of_basins(reports.sector_table_report(cube), sector_ref), "sector_table")
    written(_of_basins(reports.residence_table_report(cube), sector_ref), "residence_table")
    # a row of the yearly reports sums the chosen sectors; there are few basins
    sectors = sector_ref.groupBy("basin").agg(F.collect_set("sector").alias("sectors")).orderBy("basin").collect()
    for name, report in (("year_table", reports.year_table_report), ("year_series", reports.year_series_long)):
        parts = [report(cube, row.sectors).withColumn("basin", F.lit(row.basin)) for row in sectors]
        if parts:
            whole = parts[0]
            for part in parts[1:]:
                whole = whole.unionByName(part)
            written(whole, name)
    cube.release()
    return top
