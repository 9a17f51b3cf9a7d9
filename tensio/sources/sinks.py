"""Table sinks.

Outputs are written as Parquet folders. Intermediate tables that a job
writes and reads back to cut its lineage go through
``tensio.operators.staging``, which uses the same writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet under ``path``, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
