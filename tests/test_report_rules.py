"""Rules of the reports and of the fact build, on rows whose results are worked out by hand."""

from tensio import jobs
from tensio.plans import etl, maps, measures, reports
from tensio.sources.tables import schema_of


def facts(spark, rows):
    """Wish rows with the given values, all others null; ids follow the order."""
    schema = schema_of("allocation_facts")
    return spark.createDataFrame(
        [tuple({"fact_id": i, **row}.get(f.name) for f in schema.fields) for i, row in enumerate(rows)], schema)


BASE = {"year": 2023, "sector": "Nord", "residence": "Cité A", "tier": "1", "round_label": "Tour 1",
        "lat": 50.0, "lon": 3.0, "housing_units": 100.0, "places_total": 10.0, "places_compl": 2.0,
        "renewals_confirmed": 40.0}


def wish(student, **values):
    return BASE | {"student": student} | values


def test_renewals_of_a_residence_with_a_missing_stock_value_count_once(spark):
    rows = facts(spark, [wish("s1"), wish("s2", housing_units=None)])
    got = reports.sector_table_report(rows).first()
    assert (got.renewals_confirmed, got.pct_of_stock) == (40.0, 40.0)


def test_series_and_yearly_table_offer_the_same_places(spark):
    rows = facts(spark, [wish("s1", places_total=None), wish("s2"), wish("s3", residence="Cité B", places_total=5.0)])
    assert reports.year_series_report(rows).first().places_offered == 15.0
    assert reports.year_table_report(rows).first().places_offered == 15.0


def test_missing_places_are_left_out_of_every_sum(spark):
    rows = facts(spark, [wish("s1", places_total=None, places_compl=None), wish("s2"), wish("s3", residence="Cité B", places_compl=2.0),
                         wish("s4", residence="Cité C", places_total=None, places_compl=4.0),
                         wish("s5", sector="Sud", places_total=None, places_compl=None)])
    assert [tuple(r) for r in measures.places_offered_first_by_year(rows).collect()] == [(2023, 20.0)]
    assert [tuple(r) for r in measures.compl_places_by_sector_value(rows).collect()] == [(2023, "Nord", 6.0)]
    assert {r.sector: r.tension_adj for r in measures.adjusted_tension_by_sector(rows).collect()} == {"Nord": 0.9, "Sud": None}
    assert {r.sector: r.pct_unreserved for r in measures.unreserved_share_by_sector(rows).collect()} == {"Nord": 30.0, "Sud": None}


def test_reports_over_two_of_three_sectors(spark):
    rows = facts(spark, [wish("s1"), wish("s2"), wish("s1", sector="Sud", residence="Cité B", places_total=1.0),
                         wish("s3", sector="Est", residence="Cité C", places_total=1.0), wish("s4", sector="Est", residence="Cité C")])
    top = measures.top_residences_by_tension(rows, sectors=["NORD", "Sud"]).orderBy("rank").collect()
    assert [(r["rank"], r.residence, r.tension) for r in top] == [(1, "Cité B", 1.0), (2, "Cité A", 0.2)]
    series = {r.type: r.value for r in reports.year_series_long(rows, ["nord", "SUD"]).collect()}
    assert (series["demand"], series["places_offered"], series["places_compl"]) == (3.0, 11.0, 4.0)


def test_map_keeps_both_points_when_one_complementary_value_is_missing(spark):
    rows = facts(spark, [wish("s1"), wish("s2", residence="Cité B", places_compl=None), wish("s3", year=None)])
    ref = spark.createDataFrame([("Nord", "Bassin Haut", 50.0, 3.0)], schema_of("sector_ref"))
    points = maps.basin_map_points(rows, ref).collect()
    assert sorted((p.year, p.type) for p in points) == [(2023, "Brute"), (2023, "Réajustée")]
    assert [p.year for p in maps.sector_map_points(rows, metric="adjusted").collect()] == [2023]


def test_map_keeps_the_gross_point_without_any_complementary_value(spark):
    rows = facts(spark, [wish("s1", places_compl=None)])
    ref = spark.createDataFrame([("Nord", "Bassin Haut", 50.0, 3.0)], schema_of("sector_ref"))
    assert [(p.type, p.tension) for p in maps.basin_map_points(rows, ref).collect()] == [("Brute", 0.1)]


def test_a_later_capacity_sheet_gives_its_places(spark):
    wishes = spark.createDataFrame(
        [(1, 2025, "Cité A", "Tour 1"), (2, 2025, "Cité A", "Tour 2"), (3, 2026, "Cité A", "Tour 1")],
        "row_no long, year int, residence string, round_label string")
    sheets = spark.createDataFrame(
        [(2025, "A", "Cité A", None, 100.0, 50.0, 0.0, 0.0, 7.0)],
        "sheet_year int, raw_name string, residence string, tour_21_22 double, reservations1 double, "
        "reservations2 double, reservations3 double, reservations4 double, phase_c double")
    got = {r.row_no: (r.places_r1, r.places_r2, r.places_total, r.places_compl)
           for r in etl.attach_capacity(wishes, sheets, sheets).collect()}
    assert got == {1: (100.0, 0.0, 157.0, 7.0), 2: (0.0, 50.0, 157.0, 7.0), 3: (0.0, 0.0, 0.0, 0.0)}


def test_unreadable_renewal_years_are_a_group_without_year(spark):
    rows = spark.createDataFrame(
        [(i, "s", "Cité A", year, "Confirmée") for i, year in enumerate(["NaN", "20230000000", "x", "2023.0"])],
        schema_of("renewal_rows"))
    dim = spark.createDataFrame([("Cité A", "Nord")], "residence string, sector string")
    got = {r.year: (r.renewal_requests, r.sector) for r in etl.renewal_summary(rows, dim).collect()}
    assert got == {None: (3, "Nord"), 2023: (1, "Nord")}


def test_written_tables_hold_the_returned_rows(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    for job, part in ((jobs.stock_with_sector, None), (jobs.name_reconciliation, "sheet_year")):
        path = str(tmp_path / job.__name__)
        returned = job(spark, folder, path)
        stored = spark.read.parquet(path)
        assert stored.count() > 0
        assert returned.exceptAll(stored.select(*returned.columns)).count() == 0
        if part:
            assert all(p.name.startswith(("_", ".", f"{part}=")) for p in (tmp_path / job.__name__).iterdir())
