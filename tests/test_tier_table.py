"""The wide tier table holds exactly the long tier matrix, columns in display order."""

import os

import pytest

from tensio import jobs
from tensio.plans.tiers import NON_SCHOLAR, TIER_ORDER, TOTAL_SECTOR, TOTAL_TIER


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wide_table_round_trips_to_the_long_matrix(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    long = {(r["sector"], r["tier"]): r["students"]
            for r in jobs.tier_matrix(spark, root).collect()}
    wide = jobs.tier_table(spark, root)
    tiers = wide.columns[1:]
    assert wide.columns[0] == "sector" and tiers[-2:] == [NON_SCHOLAR, TOTAL_TIER]
    known = [t for t in tiers[:-2] if t in TIER_ORDER]
    assert known == [t for t in TIER_ORDER if t in known]
    assert set(tiers) == {t for _, t in long}
    rows = wide.collect()
    assert rows[-1]["sector"] == TOTAL_SECTOR
    got = {(r["sector"], t): r[t] for r in rows for t in tiers}
    assert got == long
