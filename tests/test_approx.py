"""The approximate demand stays within 5% of the exact count for 95% of groups."""

import os

from tensio.plans.measures import approx_demand_by_sector, demand_by_sector
from tensio.sources.tables import read_table


def test_approx_demand_accuracy(spark, data_dir):
    facts = read_table(spark, os.path.join(data_dir, "sf0.01"), "allocation_facts")
    exact = {(r["year"], r["sector"]): r["demand"] for r in demand_by_sector(facts).collect()}
    approx = {(r["year"], r["sector"]): r["demand_approx"]
              for r in approx_demand_by_sector(facts).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
