"""Room allocation against students asking one after the other, and free of pairs that would rather have each other."""

import math
import random
from collections import defaultdict

from tensio.plans.allocation import ROUNDS, _choices, allocate_rooms, numbered_sites, requests_by_round
from tensio.sources.tables import schema_of


def rank(tier, fact_id):
    try:
        number = float(tier)
    except (TypeError, ValueError):
        number = math.nan
    return (math.inf if math.isnan(number) else -number, fact_id)


def one_by_one(rows):
    """Each student asks their next residence until a place is found or none is left."""
    places, asked, everyone, placed = defaultdict(dict), defaultdict(dict), set(), {}
    for row in rows:
        if row["year"] is None:
            continue
        for label, column in ROUNDS.items():
            spot = (row["year"], row["residence"], label)
            places[spot] = max(places.get(spot) or 0, math.floor(row.get(column) or 0))
        if row["student"] is not None and row["round_label"] in ROUNDS:
            everyone.add((row["year"], row["student"]))
            own = asked[row["year"], row["student"], row["round_label"]]
            own.setdefault(row["residence"], row)
    for label in ROUNDS:
        wishes = {who: list(asked[*who, label].values()) for who in everyone if who not in placed and (*who, label) in asked}
        held = defaultdict(list)
        waiting = list(wishes)
        while waiting:
            who = waiting.pop()
            if not wishes[who]:
                continue
            wish = wishes[who].pop(0)
            spot = (who[0], wish["residence"], label)
            held[spot].append((rank(wish["tier"], wish["fact_id"]), who, wish))
            held[spot].sort(key=lambda x: x[0])
            if len(held[spot]) > places[spot]:
                waiting.append(held[spot].pop()[1])
        placed |= {who: wish for entries in held.values() for _, who, wish in entries}
    return {who: placed.get(who) for who in everyone}


def test_like_asking_one_by_one(spark):
    chance = random.Random(11)
    rows = []
    for i in range(1500):
        site = min(int(chance.expovariate(0.5)), 7)  # most students want the first residences
        rows.append({"fact_id": i, "year": chance.choice([2022, 2023, None, 2023]), "residence": f"R{site}",
                     "student": None if chance.random() < 0.03 else f"s{chance.randrange(250)}",
                     "round_label": chance.choice([*ROUNDS, None, "Tour 5"]),
                     "tier": chance.choice(["1", "2", "7", "0 Bis", "", None, "NaN", "10"]),
                     **{c: chance.choice([None, -1.0, 0.0, 3.9, 5.0]) if site else 9.0 for c in ROUNDS.values()}})
    schema = schema_of("allocation_facts")
    facts = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).repartition(4)
    found = allocate_rooms(facts).collect()
    want = one_by_one(rows)
    assert len(found) == len(want)
    assert sum(w is not None for w in want.values()) > 100
    for r in found:
        wish = want[r.year, r.student] or {}
        assert (r.fact_id, r.residence, r.round_label) == tuple(wish.get(c) for c in ("fact_id", "residence", "round_label"))


def test_without_requests(spark):
    assert allocate_rooms(spark.createDataFrame([], schema_of("allocation_facts"))).count() == 0


def test_requests_are_not_sorted_to_find_the_first(spark):
    row = {"fact_id": 1, "year": 2022, "residence": "R", "student": "s", "round_label": "Tour 1", "places_r1": 1.0}
    schema = schema_of("allocation_facts")
    facts = spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema)
    requests = requests_by_round(facts, numbered_sites(facts))
    for rows in (requests, _choices(requests, None)):
        assert "SortAggregate" not in rows._jdf.queryExecution().executedPlan().toString()
