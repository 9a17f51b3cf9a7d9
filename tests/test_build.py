"""Whole fact build: ids, schema, capacity-only rows and a measure round trip."""

import pytest
from pyspark.sql import functions as F

from fixtures import write_fixture
from tensio import jobs
from tensio.plans import etl, measures
from tensio.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_fixture(str(tmp_path_factory.mktemp("build")))


def test_fact_build_shape(spark, root):
    facts = jobs.housing_fact_build(spark, root)
    assert facts.columns == [c for c, _ in SCHEMAS["allocation_facts"]]
    rows = facts.collect()
    ids = [r["fact_id"] for r in rows]
    assert len(ids) == len(set(ids))
    repaired = jobs.wishes_fill_down(spark, root).count()
    extra = jobs.capacity_only_rows(spark, root).count()
    request_rows = [r for r in rows if r["fact_id"] >= 0]
    assert len(request_rows) >= repaired
    assert len([r for r in rows if r["fact_id"] < 0]) == extra
    assert all(r["student"] is None and r["round_label"] is None
               for r in rows if r["fact_id"] < 0)
    # recoded labels only
    labels = {r["round_label"] for r in request_rows}
    assert not any(lab and lab.startswith(("Sous-Phase", "2024 sous")) for lab in labels)


def test_both_tables_are_written(spark, root, tmp_path):
    returned = jobs.housing_fact_build(spark, root, str(tmp_path / "built"))
    assert returned.count() == jobs.housing_fact_build(spark, root).count()
    stock = spark.read.parquet(str(tmp_path / "built" / "stock"))
    assert stock.exceptAll(jobs.stock_with_sector(spark, root)).count() == 0 < stock.count()


def test_capacity_rules_per_year(spark, root):
    facts = jobs.housing_fact_build(spark, root)
    by_year = {r["year"]: r for r in facts.where(F.col("fact_id") >= 0)
               .groupBy("year").agg(F.max("places_total").alias("pt"),
                                    F.min("places_total").alias("pmin")).collect()}
    # 2025 and the null year have no sheet: zero places
    assert by_year[2025]["pt"] == 0.0 and by_year[None]["pt"] == 0.0


def test_measures_run_on_built_facts(spark, root):
    facts = jobs.housing_fact_build(spark, root)
    out = measures.gross_tension_by_sector(facts).collect()
    assert out


def test_stock_with_sector_keeps_every_stock_row(spark, root):
    t = Tables(spark, root)
    stock = etl.stock_by_residence_year(t.stock_rows, t.site_aliases)
    enriched = jobs.stock_with_sector(spark, root)
    assert enriched.select("residence", "year").distinct().count() == \
        stock.select("residence", "year").distinct().count()


def test_repair_counts_add_up(spark, root):
    counts = {r["reason"]: r["rows"] for r in jobs.wishes_repair_counts(spark, root).collect()}
    assert counts["kept"] == jobs.wishes_fill_down(spark, root).count()
    assert counts["no_residence"] == 1 and counts["closed_residence_year"] == 1
