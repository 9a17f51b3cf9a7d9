"""Name suggestions, lost places, shared and renewed demand, and the season run."""

from tensio import jobs
from tensio.plans import etl, measures, name_search
from tensio.sources.tables import schema_of


def distance(a, b):
    """Fewest insertions, deletions and replacements of one character."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_a_search_of_every_pair(spark):
    aliases = [("Les Érables", "Les Érables", "Cite"), ("Bellevue", "Bellevue", "Residence"), ("Bellevie", "Anse", "Cite"),
               ("Pont", "Pont Neuf", "Residence"), ("", "Vide", "Residence"), ("Jean  Moulin", "Jean Moulin", "Cite"),
               ("Grande Avenue du Parc", "Parc", "Residence"), (None, "Rien", "Cite")]
    names = ["les  érables ", "Les Erables", "Belleve", "bellevue", "BELLE\nVUE", "Point", "ab", "abcdefgh", "Jean Moulin B",
             "Avenue du Parc", "rande Avenue dd Parcs", "Tout autre nom", "TOTAL", "Pont", None, "Pont", "XX Jean Moulin"]
    rows = spark.createDataFrame([(n,) for n in names], "residence string")
    dictionary = spark.createDataFrame(aliases, schema_of("site_aliases"))
    got = {r.raw_name: (r.distance, r.suggestion) for r in name_search.suggest(rows, rows, dictionary).collect()}

    def plain(text):
        return " ".join(text.lower().split())

    known = [(plain(a), ("Cité " if kind == "Cite" else "Résidence ") + base) for a, base, kind in aliases if a is not None]
    expected = {}
    for name in set(names) - {"TOTAL", None} - {a for a, *_ in aliases}:
        best = min((distance(plain(name), alias), full) for alias, full in known)
        expected[name] = best if best[0] <= 4 else (None, None)
    assert got == expected


def test_names_with_an_equal_alias_are_compared_with_no_other(spark, monkeypatch):
    # made-up residences that all share their first words
    dictionary = spark.createDataFrame([(f"Les Tilleuls {n:04d}", f"Tilleuls {n}", "Cite") for n in range(200)], schema_of("site_aliases"))
    rows = spark.createDataFrame([(f"LES TILLEULS {n:04d}",) for n in range(200)], "residence string")
    searched, nearest = [], name_search._nearest

    def counted(names, full, limit):
        searched.append(names.count())
        return nearest(names, full, limit)

    monkeypatch.setattr(name_search, "_nearest", counted)
    assert name_search.suggest(rows, rows, dictionary, 1).where("distance = 0").count() == 200
    assert searched == [200, 0]


def test_places_of_a_sheet_are_attached_or_lost_for_a_reason(spark):
    schema = ("sheet_year int, raw_name string, residence string, tour_21_22 double, reservations1 double, "
              "reservations2 double, reservations3 double, reservations4 double, phase_c double")
    sums = spark.createDataFrame([
        (2021, "A", "Cité A", 9.0, 1.0, 0.0, 0.0, 0.0, 5.0), (2023, "A", "Cité A", 0.0, 10.0, 20.0, 0.0, 0.0, 3.0),
        (2023, "B", "Cité B", 0.0, 7.0, 0.0, 0.0, 0.0, 1.0), (2023, "C", "Cité C", 0.0, 4.0, 0.0, 0.0, 0.0, 0.0)], schema)
    wishes = spark.createDataFrame([("Cité A", 2021, None), ("Cité A", 2023, "Tour 1"), ("Cité A", 2023, None)],
                                   "residence string, year int, round_label string")
    closures = spark.createDataFrame([("Cité C", 2023)] * 2, schema_of("site_closures"))
    got = {(r.sheet_year, r.outcome): r.places for r in etl.places_lost_by_year(sums, wishes, closures).collect()}
    assert got == {(2021, "closed"): 0.0, (2021, "no_request"): 0.0, (2021, "no_round"): 0.0, (2021, "attached"): 9.0,
                   (2023, "closed"): 4.0, (2023, "no_request"): 8.0, (2023, "no_round"): 20.0, (2023, "attached"): 13.0}


def test_shared_and_renewed_demand(spark):
    columns = schema_of("allocation_facts")
    wishes = [(2023, "B", "s1"), (2023, "A", "s1"), (2023, "A", "s1"), (2023, "C", "s1"), (2023, "A", "s2"), (2023, "B", "s2"),
              (None, "A", "s1"), (None, "B", "s1"), (2022, "A", "s2"), (2023, None, "s3"), (2023, "A", None)]
    facts = spark.createDataFrame([tuple(
        {"fact_id": i, "year": y, "sector": s, "student": n, "residence": "R", "places_total": 4.0}.get(f.name)
        for f in columns.fields) for i, (y, s, n) in enumerate(wishes)], columns)
    pairs = {tuple(r) for r in measures.shared_demand_by_sector_pair(facts).collect()}
    assert pairs == {(2023, "A", "B", 2), (2023, "A", "C", 1), (2023, "B", "C", 1), (None, "A", "B", 1)}
    renewed = spark.createDataFrame([(2023, "s1"), (2023, "s1"), (None, "s1"), (2021, "s2")], "year int, student string")
    rows = {(r.year, r.sector): tuple(r)[2:] for r in measures.demand_without_renewals(facts, renewed).collect()}
    assert rows[2023, "A"] == (2, 1, 1, 4.0, 0.25)
    assert rows[None, "A"] == (1, 0, 1, 4.0, 0.25)
    assert rows[2022, "A"] == (1, 0, 1, 4.0, 0.25)


def test_season_run_writes_every_table(spark, data_dir, tmp_path):
    returned = jobs.publish_tables_from_exports(spark, f"{data_dir}/sf0.001", str(tmp_path / "season"))
    stored = {p.name: spark.read.parquet(str(p)) for p in (tmp_path / "season").iterdir()}
    assert set(stored) == {"wishes", "stock", "sector_table", "residence_table", "year_table"}
    assert all(table.count() > 0 for table in stored.values())
    assert returned.count() == stored["sector_table"].count()
    demand = stored["wishes"].where("sector is not null and student is not null").select(
        "year", "sector", "student").distinct().groupBy("year", "sector").count()
    same = returned.join(demand, ["year", "sector"]).where("demand = count")
    assert same.count() == returned.count()
