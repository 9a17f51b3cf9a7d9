"""Per-basin export: one folder per basin with points, none for empty basins."""

import os

from fixtures import write_fixture
from tensio.plans.maps import basin_map_points, export_basin_points
from tensio.sources.tables import Tables


def test_export_one_folder_per_basin(spark, tmp_path):
    root = write_fixture(str(tmp_path / "tables"))
    t = Tables(spark, root)
    facts = t.allocation_facts
    out = str(tmp_path / "export")
    written = export_basin_points(facts, t.sector_ref, None, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("basin_slug="))
    basins = {r["basin"] for r in basin_map_points(facts, t.sector_ref).collect()}
    assert len(folders) == len(basins)
    assert len(folders) >= 1
    assert written.count() == spark.read.schema(written.schema).parquet(out).count()


def test_dual_points_offset(spark, tmp_path):
    from tensio.plans.maps import dual_metric_points
    root = write_fixture(str(tmp_path / "t2"))
    pts = dual_metric_points(Tables(spark, root).allocation_facts).collect()
    by_key = {}
    for p in pts:
        by_key.setdefault((p["year"], p["sector"]), {})[p["type"]] = p
    for pair in by_key.values():
        assert set(pair) == {"Brute", "Réajustée"}
        assert pair["Réajustée"]["lat"] < pair["Brute"]["lat"]
        assert pair["Réajustée"]["lon"] > pair["Brute"]["lon"]
