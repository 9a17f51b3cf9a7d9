"""Typed readers for the input tables of the housing job.

Each table has a declared schema; ``read_table`` projects and casts the stored
columns to it, so downstream code sees stable types whatever the writer
inferred. Projection is lazy: Catalyst prunes the Parquet ``ReadSchema`` down
to the columns a query actually uses, and filters on them are pushed to the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    # raw allocation-request export, one row per wish in file order
    "request_rows": [
        ("row_no", L), ("residence", S), ("year", I), ("sector", S),
        ("round_label", S), ("student", S), ("tier", S),
    ],
    # yearly capacity sheets stacked, one sheet per sheet_year
    "capacity_rows": [
        ("row_no", L), ("sheet_year", I), ("residence", S), ("tour_21_22", D),
        ("reservations1", D), ("reservations2", D), ("reservations3", D),
        ("reservations4", D), ("phase_c", D), ("waiting_list", D),
    ],
    # housing stock sheet
    "stock_rows": [
        ("row_no", L), ("residence", S), ("year", I), ("housing_units", D),
        ("studio_units", D), ("shared_units", D), ("adapted_units", D),
    ],
    # renewal applications; year is free text in the export
    "renewal_rows": [
        ("row_no", L), ("student", S), ("residence", S), ("year", S), ("status", S),
    ],
    # enriched wish table read by the reporting side
    "allocation_facts": [
        ("fact_id", L), ("year", I), ("sector", S), ("residence", S), ("student", S),
        ("round_label", S), ("tier", S), ("housing_units", D),
        ("places_r1", D), ("places_r2", D), ("places_r3", D), ("places_r4", D),
        ("places_total", D), ("places_compl", D), ("renewal_requests", D),
        ("renewals_confirmed", D), ("acceptance_pct", D), ("lat", D), ("lon", D),
    ],
    # residence name dictionary
    "site_aliases": [("alias", S), ("base_name", S), ("kind", S)],
    # residence-years whose requests are void
    "site_closures": [("residence", S), ("year", I)],
    # sectors with their basin and centroid
    "sector_ref": [("sector", S), ("basin", S), ("lat", D), ("lon", D)],
    # ordered sector recoding rules
    "sector_rules": [("rule_pass", I), ("residence", S), ("old_sector", S), ("sector", S)],
    # one GeoJSON FeatureCollection per row
    "boundary_files": [("file_name", S), ("geojson", S)],
}


def schema_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared types."""
    return typed(spark.read.parquet(os.path.join(root, f"{name}.parquet")), name)


class Tables:
    """Lazy access to the input tables below one folder: ``Tables(spark, root).request_rows``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
