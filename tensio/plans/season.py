"""Season run: from the raw exports to the finished report tables in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tensio.operators.staging import stage
from tensio.plans import etl, reports
from tensio.plans.rollups import FactCube
from tensio.sources.sinks import write_table

REPORTS = {
    "sector_table": reports.sector_table_report,
    "residence_table": reports.residence_table_report,
    "year_table": reports.year_table_report,
}


def publish(t, out: str) -> DataFrame:
    """Write every table of a season below ``out`` and return the sector table.

    ``t`` gives the raw tables (a ``Tables``-like object). Writes the enriched
    ``wishes`` and ``stock``, then ``sector_table``, ``residence_table`` and
    ``year_table`` for all years and sectors, made from the written wishes.
    """
    requests, _ = stage(etl.recoded_requests(t.request_rows, t.site_closures, t.sector_rules), "requests")

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{out}/{name}")

    written(etl.build_stock(t, recoded=requests), "stock")
    cube = FactCube(written(etl.build_facts(t, recoded=requests), "wishes"))
    tables = {name: written(report(cube), name) for name, report in REPORTS.items()}
    cube.release()
    return tables["sector_table"]
