"""The chunked fill-down equals a plain sequential fill, for any chunk size."""

import random

from tensio.operators.fill import fill_down


def sequential(rows):
    out, last = {}, {}
    for g, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if v is not None:
            last[g] = v
        out[(g, pos)] = last.get(g)
    return out


def make_rows(seed, n=400, groups=3):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        positions = rnd.sample(range(n * 3), n)  # sparse, unordered positions
        for p in positions:
            v = None if rnd.random() < 0.8 else f"name{rnd.randint(0, 20)}"
            rows.append((g, p, v))
    return rows


def test_fill_matches_sequential_for_all_chunk_sizes(spark):
    rows = make_rows(1)
    want = sequential(rows)
    df = spark.createDataFrame(rows, "g int, pos bigint, v string").repartition(7)
    for chunk in (1, 3, 17, 100, 1 << 20):
        got = {(r["g"], r["pos"]): r["v"]
               for r in fill_down(df, "v", "pos", within=["g"], chunk_rows=chunk).collect()}
        assert got == want, chunk


def test_fill_without_groups_and_leading_nulls(spark):
    rows = [(0, 5, None), (0, 6, None), (0, 7, "a"), (0, 8, None), (0, 30, None),
            (0, 31, "b"), (0, 90, None)]
    df = spark.createDataFrame([(p, v) for _, p, v in rows], "pos bigint, v string")
    got = {r["pos"]: r["v"] for r in fill_down(df, "v", "pos", chunk_rows=4).collect()}
    assert got == {5: None, 6: None, 7: "a", 8: "a", 30: "a", 31: "b", 90: "b"}


def test_fill_window_is_bounded_by_chunks(spark):
    df = spark.createDataFrame([(i, None) for i in range(10)], "pos bigint, v string")
    plan = fill_down(df, "v", "pos", chunk_rows=4)._jdf.queryExecution().executedPlan().toString()
    assert "__fill_chunk" in plan
