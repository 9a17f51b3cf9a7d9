"""Null, division, rounding, text and band rules of the column helpers."""

import math

from pyspark.sql import functions as F

from tensio.functions.bands import band_label, band_size
from tensio.functions.nulls import ratio, round_half_up, sum0
from tensio.functions.text import ci_in, extract_digits, fold_accents, slugify, squish


def one(spark, expr, value, schema="x double"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_ratio_zero_and_null_denominator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (None, 2.0), (3.0, 2.0)], "n double, d double")
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    assert got == [None, None, None, 1.5]


def test_round_half_up_on_decimal_value(spark):
    # 0.125 and 2.675 are ties in decimal; 23/40 = 0.575 exactly
    df = spark.createDataFrame([(0.125,), (2.675,), (23 / 40,), (-0.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got[:3] == [0.13, 2.68, 0.58]
    assert got[4] is None
    assert one(spark, round_half_up(F.lit(0.05), 1), 0.0) == 0.1


def test_ratio_just_below_a_half_rounds_down(spark):
    df = spark.createDataFrame([(1500, 30000001)], "a long, b long")
    assert df.select(round_half_up(ratio("a", "b"), 4)).first()[0] == 0.0


def test_sums(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0), ("b", None), ("c", 2.0)],
                               "k string, v double")
    got = {r["k"]: r["s0"] for r in df.groupBy("k").agg(sum0("v").alias("s0")).collect()}
    assert got == {"a": 0.0, "b": 1.0, "c": 2.0}


def test_exact_ties_round_up_at_any_size(spark):
    pairs = [(323, 80, 303.8), (3291, 800, 311.4), (10005, 10000, 0.1), (9995, 10000, -0.1), (80000323, 80, 100000303.8),
             (1, 3, -66.7)]
    rows = spark.createDataFrame(pairs, "a long, b long, want double")
    grown = round_half_up((ratio("a", "b") - 1) * 100, 1)
    assert all(r.got == r.want for r in rows.select("want", grown.alias("got")).collect())
    assert one(spark, round_half_up(ratio(F.lit(3291), F.lit(800)) * 100, 2), 0.0) == 411.38


def test_extract_digits(spark):
    df = spark.createDataFrame([("Tour 3",), ("Phase complémentaire",), (None,), ("2024 sous-phase 1",)],
                               "x string")
    assert [r[0] for r in df.select(extract_digits("x")).collect()] == [3, None, None, 20241]


def test_squish(spark):
    # names with stray line breaks and spaces, made up for the test
    df = spark.createDataFrame([("  Résidence\r\nLes  Pins \n",), ("a\tb",), (None,)], "x string")
    assert [r[0] for r in df.select(squish("x")).collect()] == ["Résidence Les Pins", "a b", None]


def test_slugify_and_fold(spark):
    df = spark.createDataFrame([("Côte d'Opale",), ("__Île-de-France__",), ("Timișoara Œuvre",)],
                               "x string")
    got = [r[0] for r in df.select(slugify("x")).collect()]
    assert got == ["Cote_d_Opale", "Ile-de-France", "Timisoara_uvre"]
    assert one(spark, fold_accents(F.col("x")), "àéèêëïôùüç", "x string") == "aeeeeiouuc"


def test_ci_in(spark):
    df = spark.createDataFrame([("Arden",), ("ARDEN",), ("other",), (None,)], "x string")
    assert [r[0] for r in df.select(ci_in("x", ["arden"])).collect()] == [True, True, False, False]


def test_band_edges(spark):
    vals = [0.99, 1.0, 4.99, 5.0, 7.99, 8.0, 9.99, 10.0, 1e9, None, math.inf, math.nan]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [(r[0], r[1]) for r in df.select(band_label("x"), band_size("x")).collect()]
    assert got == [("≤1", 2), ("1 à 4", 4), ("1 à 4", 4), ("5 à 7", 8), ("5 à 7", 8),
                   ("8 à 9", 12), ("8 à 9", 12), (">10", 16), (">10", 16),
                   (None, None), (None, None), (None, None)]
