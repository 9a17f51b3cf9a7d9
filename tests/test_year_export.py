"""The exported yearly table equals the shown one except for the adjusted
pressure, which it computes from the table's own last-round demand."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tensio import jobs


def half_up(x, digits):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def expected_adjusted(row):
    places, last, compl = row["places_offered"], row["demand_last"], row["places_compl"]
    if places is None or last is None or compl is None or places == 0:
        return None
    return half_up((last + places - compl) / places, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_differs_only_in_adjusted_pressure(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    shown = {r["year"]: r.asDict() for r in jobs.year_table_report(spark, root).collect()}
    export = {r["year"]: r.asDict() for r in jobs.year_table_export(spark, root).collect()}
    assert shown.keys() == export.keys() and export
    for year, row in export.items():
        other = shown[year]
        for c, v in row.items():
            if c != "tension_adj":
                assert v == other[c], (year, c)
        want = expected_adjusted(row)
        assert (row["tension_adj"] is None) == (want is None), year
        if want is not None:
            assert abs(row["tension_adj"] - want) < 1e-9, year
