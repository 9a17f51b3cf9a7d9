"""Each completed export named in the manifest folder yields the same reports
as a batch run over the whole export, whatever the number of its files."""

import json
import os

import pyarrow.parquet as pq

from compare import diff, spark_rows
from fixtures import write_fixture
from tensio.plans import reports
from tensio.streaming.uploads import report_uploads


def test_reports_per_export(spark, tmp_path):
    tables = write_fixture(str(tmp_path / "tables"))
    full = pq.read_table(os.path.join(tables, "allocation_facts.parquet"))
    years = full.column("year").to_pylist()
    exports = tmp_path / "exports"
    # export a: the whole table split over three files; export b: its 2022 rows
    (exports / "a").mkdir(parents=True)
    n = full.num_rows
    for k, (lo, hi) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        pq.write_table(full.slice(lo, hi - lo), str(exports / "a" / f"part-{k}.parquet"))
    (exports / "b").mkdir()
    pq.write_table(full.take([i for i, y in enumerate(years) if y == 2022]),
                   str(exports / "b" / "part-0.parquet"))
    manifests = tmp_path / "manifests"
    manifests.mkdir()
    (manifests / "m1.json").write_text(
        json.dumps({"export_id": "a", "path": str(exports / "a")}) + "\n"
        + json.dumps({"export_id": "b", "path": str(exports / "b")}) + "\n")

    out = tmp_path / "out"
    q = report_uploads(spark, str(manifests), str(out), str(tmp_path / "ckpt"))
    q.awaitTermination(600)
    assert sorted(os.listdir(out)) == ["export_id=a", "export_id=b"]

    facts = spark.read.parquet(os.path.join(tables, "allocation_facts.parquet"))
    want = reports.sector_table_report(facts)
    got = spark.read.parquet(str(out / "export_id=a" / "sector_table")).select(*want.columns)
    assert not diff(spark_rows(got), spark_rows(want))
    part = spark.read.parquet(str(out / "export_id=b" / "sector_table"))
    assert 0 < part.count() < got.count()
    assert {r["year"] for r in part.collect()} == {2022}
