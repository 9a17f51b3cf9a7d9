"""Recompute the report datasets whenever a new fact-table export is complete.

Every table is recomputed when a new export arrives. An export is a folder
of Parquet files of any size. When an export is
complete, its producer drops one small JSON manifest file into
``manifest_dir`` naming it: ``{"export_id": "...", "path": "..."}`` (one
object per line; a file may list several exports).

A file-source stream watches ``manifest_dir``. Each micro-batch holds the
manifest lines of the new files (a handful of rows: one per export); for
each export the whole folder is read as a batch table, its cube is built
once, and every report dataset is written under
``output_dir/export_id=<id>/<report>``. Outputs are overwritten per export
id, so a batch replayed after a failure rewrites the same folders; the
stream's own checkpoint (``checkpoint_location``) records which manifest
files were processed.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tensio.plans import maps, reports
from tensio.plans.rollups import FactCube
from tensio.sources.tables import schema_of, typed

MANIFEST_SCHEMA = T.StructType([T.StructField("export_id", T.StringType()),
                                T.StructField("path", T.StringType())])

# so that a batch has few exports, however many are waiting
MANIFESTS_PER_BATCH = 20


def _report_builders(year: int | None, sectors: Iterable[str] | None
                     ) -> dict[str, Callable[[FactCube], DataFrame]]:
    s = None if sectors is None else list(sectors)
    return {
        "sector_table": lambda c: reports.sector_table_report(c, year, s),
        "year_table": lambda c: reports.year_table_report(c, s),
        "year_series": lambda c: reports.year_series_report(c, s),
        "sector_points": lambda c: maps.sector_map_points(c, year, s),
    }


def write_reports(facts: DataFrame, out: str, year: int | None = None,
                  sectors: Iterable[str] | None = None) -> list[str]:
    """Write every report dataset of one fact table under ``out``; returns their names."""
    cube = FactCube(facts, materialize=True, rollups=("students", "capacity"))
    try:
        names = []
        for name, build in _report_builders(year, sectors).items():
            build(cube).write.mode("overwrite").parquet(os.path.join(out, name))
            names.append(name)
        return names
    finally:
        cube.release()


def report_uploads(spark: SparkSession, manifest_dir: str, output_dir: str,
                   checkpoint_location: str, year: int | None = None,
                   sectors: Iterable[str] | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes the waiting manifests and stops."""
    stream = spark.readStream.schema(MANIFEST_SCHEMA).option(
        "maxFilesPerTrigger", MANIFESTS_PER_BATCH).json(manifest_dir)
    facts_schema = schema_of("allocation_facts")

    def run(batch: DataFrame, batch_id: int) -> None:
        # control rows only: one small row per completed export in this batch
        exports = sorted({(r["export_id"], r["path"]) for r in batch.collect()
                          if r["export_id"] and r["path"]})
        for export_id, path in exports:
            facts = typed(spark.read.schema(facts_schema).parquet(path), "allocation_facts")
            write_reports(facts, os.path.join(output_dir, f"export_id={export_id}"),
                          year, sectors)

    writer = (stream.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()
