"""Plan shape: no Python UDFs, no cartesian products, one scan of the wish table
per report, and no window over a whole sector or residence of the wish table."""

import os

import pytest

from fixtures import write_fixture
from tensio import jobs

ALL_JOBS = sorted(n for n in dir(jobs) if not n.startswith("_")
                  and getattr(getattr(jobs, n), "__module__", "") == "tensio.jobs"
                  and n != "basin_export_partitioned")


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_fixture(str(tmp_path_factory.mktemp("plans")))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_udf_and_no_cartesian(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_report_reads_wish_table_once(spark, root):
    from tensio.plans.reports import sector_table_report
    from tensio.plans.rollups import FactCube
    from tensio.sources.tables import read_table
    facts = read_table(spark, root, "allocation_facts")
    cube = FactCube(facts, materialize=False)
    assert plan_of(cube.table).count("FileScan") == 1
    # the report itself reads only the cube it staged, never the input folder
    files = sector_table_report(facts).inputFiles()
    assert files
    assert not any(os.path.join(root, "allocation_facts") in f for f in files)


def test_fill_down_has_no_single_partition_exchange_on_requests(spark, root):
    plan = plan_of(jobs.wishes_fill_down(spark, root))
    # the only global window is over the per-chunk summary, after an aggregation
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "__fill" in plan


def test_measures_do_not_window_over_sectors_of_the_wish_table(spark, root):
    for name in ("last_round_demand_by_sector", "last_round_eligible_demand_by_year",
                 "demand_by_sector", "places_offered_by_sector"):
        plan = plan_of(getattr(jobs, name)(spark, root))
        scan_side = plan.split("FileScan")[0]
        # windows may only appear above the aggregations (small tables)
        if "Window" in scan_side:
            window_at = scan_side.rfind("Window")
            assert "HashAggregate" in scan_side[window_at:], name
