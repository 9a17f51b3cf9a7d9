"""Measures give the same rows from the fact table and from a materialised cube."""

import pytest

from compare import diff, spark_rows
from fixtures import write_fixture
from tensio.plans import measures as M
from tensio.plans import tiers
from tensio.plans.rollups import FactCube
from tensio.sources.tables import read_table

SOURCE_MEASURES = [
    "demand_by_sector", "eligible_demand_by_sector", "last_round_demand_by_sector",
    "last_round_eligible_demand_by_sector", "demand_by_year", "last_round_eligible_demand_by_year",
    "housing_total_by_sector", "places_offered_by_sector", "compl_places_by_sector_value",
    "sector_centroids", "renewal_rate_by_sector", "housing_and_renewals_by_year",
    "places_offered_first_by_year", "compl_places_by_residence_value",
    "compl_places_first_per_residence", "gross_tension_by_sector", "adjusted_tension_by_sector",
    "demand_concentration", "unreserved_share_by_sector", "demand_by_residence",
    "round4_demand_by_residence", "residence_tension", "top_residences_by_tension",
    "yearly_change",
]


@pytest.fixture(scope="module")
def facts(spark, tmp_path_factory):
    root = write_fixture(str(tmp_path_factory.mktemp("cube")))
    return read_table(spark, root, "allocation_facts")


@pytest.fixture(scope="module")
def cube(facts):
    return FactCube(facts)


@pytest.mark.parametrize("name", SOURCE_MEASURES)
def test_cube_equals_direct(facts, cube, name):
    f = getattr(M, name)
    assert not diff(spark_rows(f(cube)), spark_rows(f(facts)))


@pytest.mark.parametrize("fn", [tiers.tier_matrix, tiers.tier_share, tiers.student_best_tier])
def test_tiers_cube_equals_direct(facts, cube, fn):
    for year in (2022, 2023):
        assert not diff(spark_rows(fn(cube, year)), spark_rows(fn(facts, year)))
        assert not diff(spark_rows(fn(cube, year, ["ALPHA", "beta"])),
                        spark_rows(fn(facts, year, ["alpha", "Beta"])))
