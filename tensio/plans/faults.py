"""Rows of the raw exports that a season run would drop or can't place, with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensio.operators.fill import DEFAULT_CHUNK_ROWS, fill_down
from tensio.plans import etl
from tensio.sources.sinks import write_table


def _known(df: DataFrame, names: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Mark the rows of ``df`` whose ``keys`` occur in ``names``."""
    return df.join(names.select(*keys).distinct().withColumn(flag, F.lit(True)), keys, "left")


def _first_reason(*checks: tuple[str, Column]) -> Column:
    return F.coalesce(*[F.when(check, F.lit(reason)) for reason, check in checks])


def faulty_rows(t, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> dict[str, DataFrame]:
    """For each raw export, its faulty rows with all their columns and the first ``reason`` that applies.

    ``t`` gives the raw tables (a ``Tables``-like object). The column ``named``
    holds the residence after filling down. Totals are no fault in the sheets.
    """
    named, site = F.col("named"), F.col("residence")
    filled = fill_down(t.request_rows, "residence", "row_no", chunk_rows=chunk_rows, output="named")
    requests = _known(filled, t.site_closures.withColumnRenamed("residence", "named"), ["named", "year"], "closed")
    # the sector after recoding, by the filled name
    recoded = etl.recode_sectors(requests.withColumns({"given": F.col("sector"), "written": site, "residence": named}), t.sector_rules)
    requests = _known(recoded, t.sector_ref, ["sector"], "placed").withColumns({"sector": F.col("given"), "residence": F.col("written")})
    kept = requests.where(named.isNotNull() & F.col("closed").isNull()).select(named.alias("residence"))
    aliases = t.site_aliases.select(F.col("alias").alias("named"))
    sheets = _known(fill_down(t.capacity_rows, "residence", "row_no", within=["sheet_year"], chunk_rows=chunk_rows, output="named"),
                    aliases, ["named"], "known")
    stock = _known(t.stock_rows.withColumn("named", site), aliases, ["named"], "known")
    renewals = _known(t.renewal_rows.withColumn("named", site), kept, ["residence"], "known")

    unnamed, unknown = ("no_residence", named.isNull()), ("unknown_residence", F.col("known").isNull())
    no_year = ("no_year", F.col("year").isNull())
    found = {
        "request_rows": (requests, _first_reason(unnamed, ("closed", F.col("closed").isNotNull()), no_year,
                                                 ("unknown_sector", F.col("placed").isNull()))),
        "capacity_rows": (sheets, _first_reason(unnamed, unknown)),
        "stock_rows": (stock, _first_reason(unnamed, no_year, ("no_units", F.col("housing_units").isNull()), unknown)),
        "renewal_rows": (renewals, _first_reason(unnamed, ("no_year", etl.year_of_text("year").isNull()), unknown)),
    }
    out = {}
    for source, (rows, reason) in found.items():
        if source != "request_rows":
            rows = rows.where(~named.eqNullSafe(etl.TOTAL_ROW))
        columns = getattr(t, source).columns
        out[source] = rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*columns, "named", "reason")
    return out


def export_fault_list(t, out: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``source, row_no, reason`` of every faulty row of the raw exports.

    Also writes below ``out`` the faulty rows of each export with all their
    columns, and their number per export and reason (``counts``).
    """
    listed = []
    for source, rows in faulty_rows(t, chunk_rows).items():
        write_table(rows, f"{out}/{source}")
        stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/{source}")
        listed.append(stored.select(F.lit(source).alias("source"), "row_no", "reason"))
    faults = reduce(DataFrame.union, listed)
    write_table(faults.groupBy("source", "reason").agg(F.count("*").alias("rows")), f"{out}/counts")
    return faults
