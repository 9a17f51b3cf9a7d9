"""Paths against counting every sequence, and moves after closures against a matrix solution."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tensio.operators.staging import stage
from tensio.plans import flows
from tensio.plans.flows import closure_settlement, common_paths
from tensio.sources.tables import schema_of


def table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def subsets(sectors):
    return [c for n in range(len(sectors) + 1) for c in combinations(sorted(sectors), n)]


def test_paths_like_counting_every_sequence(spark):
    chance = random.Random(7)
    rows = [{"fact_id": i, "year": chance.choice([2022, 2023, None]), "student": chance.choice([None, *[f"s{n}" for n in range(40)]]),
             "sector": chance.choice(["A", "A", "A", "B", "C", None]), "round_label": chance.choice(["Tour 1", "Tour 2", "Tour 4", None, "x"])}
            for i in range(1000)]
    own = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if None not in (r["year"], r["student"], r["sector"]) and (r["round_label"] or "x") != "x":
            own[r["year"], r["student"]][r["round_label"]].add(r["sector"])
    want = Counter()
    for rounds in own.values():
        chosen = product(*[subsets(rounds[label]) for label in sorted(rounds)])
        want.update({tuple(part for part in path if part) for path in chosen})
    want = {path: n for path, n in want.items() if 0 < sum(map(len, path)) <= 4 and n >= 0.1 * len(own)}
    got = common_paths(table(spark, "allocation_facts", rows), 0.1, 4).collect()
    assert {tuple(map(tuple, r.path)): r.students for r in got} == want and len(got) == len(want)
    assert all(r.share == r.students / len(own) for r in got)
    assert any(len(path) > 2 for path in want)


def test_paths_without_requests(spark):
    assert common_paths(table(spark, "allocation_facts", [])).count() == 0


def test_settlement_like_the_matrix_solution(spark):
    chance = random.Random(8)
    names = [f"R{i}" for i in range(7)]
    # R6 is asked for by students who ask nowhere else
    requests = [(f"s{n}", site) for n in range(60) for site in chance.sample(names[:6], chance.randint(1, 4))] + [("alone", "R6")] * 2
    places = {"R1": 10.0, "R2": 500.0, "R3": None, "R4": 3.0, "R5": 0.0}
    asked = table(spark, "request_rows", [{"row_no": i, "residence": site, "year": 2023, "student": who}
                                          for i, (who, site) in enumerate(requests)] + [{"row_no": 10**6, "year": 2023}])
    facts = table(spark, "allocation_facts", [{"fact_id": i, "year": 2023, "residence": site, "places_total": n}
                                              for i, (site, n) in enumerate(places.items())])
    closures = table(spark, "site_closures", [{"residence": site, "year": year} for site, year in (
        ("R0", 2023), ("R0", 2023), ("R4", 2023), ("R6", 2023), ("R1", 2021), (None, 2023))])
    moves = 5
    got = {(r.year, r.residence, r.other_residence): r for r in closure_settlement(asked, closures, facts, moves).collect()}

    students = {site: {who for who, other in requests if other == site} for site in names}
    shared = np.array([[len(students[a] & students[b]) if a != b else 0 for b in names] for a in names], float)
    step = shared / np.maximum(shared.sum(axis=1, keepdims=True), 1)
    kept = np.array([0 if site in ("R0", "R4", "R6") else min(1, (places.get(site) or 0) / len(students[site])) for site in names])
    onward = step * (1 - kept)
    # the sum of the first powers of ``onward``
    ever = (np.eye(7) - np.linalg.matrix_power(onward, moves)) @ np.linalg.inv(np.eye(7) - onward)
    ends = ever @ (step * kept)
    for closed in ("R0", "R4", "R6"):
        row = ends[names.index(closed)]
        for site, share in zip(names, row):
            if share:
                found = got.pop((2023, closed, site))
                assert found.share == pytest.approx(share, abs=1e-6)
                assert found.students == pytest.approx(share * len(students[closed]), abs=1e-3)
        assert got.pop((2023, closed, None)).share == pytest.approx(1 - row.sum(), abs=1e-6)
    assert [(key, r.share, r.students) for key, r in got.items()] == [((2021, "R1", None), 1.0, 0.0)]


def test_closures_of_a_year_are_followed_together(spark, monkeypatch):
    chance = random.Random(9)
    names = [f"R{i:02d}" for i in range(90)]
    shut = names[:70]
    requests = [(f"s{n}", site) for n in range(400) for site in chance.sample(names, 3)]
    asked = table(spark, "request_rows", [{"row_no": i, "residence": site, "year": 2023, "student": who}
                                          for i, (who, site) in enumerate(requests)])
    facts = table(spark, "allocation_facts", [{"fact_id": i, "year": 2023, "residence": site, "places_total": 5.0}
                                              for i, site in enumerate(names)])
    rows = []

    def counted(df, label, *more):
        found = stage(df, label, *more)
        if label == "arrived":
            rows.append(found[0].count())
        return found

    monkeypatch.setattr(flows, "stage", counted)
    got = {(r.residence, r.other_residence): r.share for r in closure_settlement(
        asked, table(spark, "site_closures", [{"residence": site, "year": 2023} for site in shut]), facts, 3).collect()}
    assert len(rows) == 3 and max(rows) <= 2 * len(names)

    students = {site: {who for who, other in requests if other == site} for site in names}
    shared = np.array([[len(students[a] & students[b]) if a != b else 0 for b in names] for a in names], float)
    step = shared / shared.sum(axis=1, keepdims=True)
    kept = np.array([0 if site in shut else min(1, 5 / len(students[site])) for site in names])
    onward = step * (1 - kept)
    ends = (np.eye(90) + onward + onward @ onward) @ (step * kept)
    want = {(site, other): share for site, row in zip(shut, ends) for other, share in zip(names, row) if share}
    want |= {(site, None): 1 - row.sum() for site, row in zip(shut, ends)}
    assert got == pytest.approx(want, abs=1e-6)
