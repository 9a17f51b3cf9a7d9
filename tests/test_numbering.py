"""The chunked running offset equals a plain prefix sum, and fact ids stay
unique and ordered for any fan-out of a request row."""

import random

from pyspark.sql import functions as F

from tensio.operators.numbering import number_rows, running_offset
from tensio.plans.etl import with_fact_ids


def prefix(rows):
    out, total = {}, 0
    for pos, n in sorted(rows):
        out[pos] = total
        total += n
    return out


def test_offset_matches_prefix_sum_for_all_chunk_sizes(spark):
    rnd = random.Random(7)
    # sparse, unordered positions, some negative, with zero counts among them
    positions = rnd.sample(range(-500, 2500), 600)
    rows = [(p, rnd.choice([0, 1, 1, 1, 2, 5])) for p in positions]
    want = prefix(rows)
    df = spark.createDataFrame(rows, "pos bigint, n int").repartition(5)
    for chunk in (1, 7, 64, 1000, 1 << 20):
        got = {r["pos"]: r["off"]
               for r in running_offset(df, "pos", "n", "off", chunk_rows=chunk).collect()}
        assert got == want, chunk


def test_fact_ids_number_any_fan_out(spark):
    # request row 2 matched 1500 sheet rows; rows 1 and 3 matched one each
    cols = ["housing_units", "sector", "renewal_requests", "renewals_confirmed", "places_r1",
            "places_r2", "places_r3", "places_r4", "places_total", "places_compl",
            "acceptance_pct"]
    rows = [(1, 10.0)] + [(2, float(k)) for k in range(1500)] + [(3, 1.0)]
    df = spark.createDataFrame(rows, "row_no bigint, places_r1 double")
    for c in cols:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c == "sector" else "double"))
    got = {(r["row_no"], r["places_r1"]): r["fact_id"]
           for r in with_fact_ids(df.repartition(3), chunk_rows=2).collect()}
    ids = sorted(got.values())
    assert ids == list(range(1, 1503))
    assert got[(1, 10.0)] == 1 and got[(3, 1.0)] == 1502
    # copies of one request row are numbered in the order of their values
    assert [got[(2, float(k))] for k in range(1500)] == list(range(2, 1502))


def test_fact_ids_of_values_attached_by_key(spark):
    values = [(2022, "Tour 1", 5.0), (2022, "Tour 1", None), (2022, "Tour 1", 3.0), (None, None, 1.0), (2023, "Tour 1", 2.0)]
    asked = [(10, 2022, "Tour 1"), (20, None, None), (30, 2023, "Tour 1"), (40, 2022, "Tour 1")]
    requests = spark.createDataFrame(asked, "row_no bigint, year int, round_label string").repartition(3)
    attached = spark.createDataFrame(values, "year int, round_label string, places_r1 double")
    found = with_fact_ids(requests, 16, attached, ["year", "round_label"])
    assert sorted((r.fact_id, r.row_no, r.places_r1) for r in found.collect()) == [
        (1, 10, 3.0), (2, 10, 5.0), (3, 10, None), (4, 20, 1.0), (5, 30, 2.0), (6, 40, 3.0), (7, 40, 5.0), (8, 40, None)]


def test_rows_are_numbered_in_any_order_of_columns(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, "a", "b"]), rnd.choice([None, *range(40)])) for _ in range(500)]
    order = [F.asc_nulls_last("name"), F.desc_nulls_first("n")]
    df = spark.createDataFrame(rows, "name string, n int").repartition(7)
    found = sorted((r.no, r.name, r.n) for r in number_rows(df, order, "no").collect())
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1] is not None, -(r[1] or 0)))
    assert [f[0] for f in found] == list(range(1, 501)) and [f[1:] for f in found] == want
