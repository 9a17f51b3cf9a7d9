"""A report for one year and a sector set equals the full report filtered to
them: shares and means are computed over every year and sector first, and the
sector set matches without regard to case."""

import os

from pyspark.sql import functions as F

from tensio.plans import reports
from tensio.sources.tables import Tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_year_and_sector_filters_commute_with_the_report(spark, data_dir):
    facts = Tables(spark, os.path.join(data_dir, "sf0.001")).allocation_facts
    full = reports.sector_table_report(facts)
    year, sectors = (full.where(F.col("year").isNotNull())
                     .groupBy("year").agg(F.collect_set("sector").alias("s"))
                     .orderBy("year").first())
    chosen = sorted(sectors)[:2]
    asked = [s.upper() for s in chosen]  # the sector set is matched without case
    got = rows(reports.sector_table_report(facts, year=year, sectors=asked))
    want = rows(full.where((F.col("year") == year) & F.col("sector").isin(chosen)))
    assert got and got == want

    res_full = reports.residence_table_report(facts)
    got = rows(reports.residence_table_report(facts, year=year, sectors=asked))
    want = rows(res_full.where((F.col("year") == year) & F.col("sector").isin(chosen)))
    assert got == want
