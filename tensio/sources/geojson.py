"""Boundary files: GeoJSON FeatureCollections → one row per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Only the parts of a feature the maps use. ``geometry`` is declared as text:
# Spark's JSON reader then keeps the geometry object's JSON text unchanged.
FEATURES = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.StructType([
            T.StructField("code", T.StringType()),
            T.StructField("nom", T.StringType()),
        ])),
        T.StructField("geometry", T.StringType()),
    ]))),
])


def boundary_features(files: DataFrame, text_col: str = "geojson",
                      name_col: str = "file_name") -> DataFrame:
    """One row per feature of every FeatureCollection in ``files``.

    Columns: file_name, code, nom (null when absent), geometry_type and
    geometry (the geometry object as GeoJSON text). Files are stacked by
    column name.
    """
    parsed = files.select(F.col(name_col).alias("file_name"),
                          F.from_json(F.col(text_col), FEATURES).alias("fc"))
    feats = parsed.select("file_name", F.explode("fc.features").alias("f"))
    return feats.select(
        "file_name",
        F.col("f.properties.code").alias("code"),
        F.col("f.properties.nom").alias("nom"),
        F.get_json_object("f.geometry", "$.type").alias("geometry_type"),
        F.col("f.geometry").alias("geometry"),
    )
