"""Stage an intermediate table as Parquet under the shared checkpoint folder.

A DataFrame consumed by several branches of one job is otherwise recomputed
by each branch (Spark shares work between branches only when their shuffles
are identical). Writing it once under ``spark.checkpoint.dir`` and reading it
back lets every branch scan the files instead: the scans are pruned to each
branch's columns and filters, and a lost executor recomputes from the files,
not from the job's raw input.

A returned DataFrame reads its staged folders lazily, so they outlive the call
that made them. ``release`` removes every folder staged so far by this Python
process once the results have been written; ``released`` does so at the end of
a ``with`` block, for the folders staged inside it.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tensio.session import checkpoint_dir
from tensio.sources.sinks import write_table


_staged: list[str] = []


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a new folder under the checkpoint folder, which ``release`` removes."""
    path = os.path.join(checkpoint_dir(spark), f"tensio-{label}-{uuid.uuid4().hex}")
    _staged.append(path)
    return path


def stage(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder under the checkpoint folder; return (its read-back, folder)."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    write_table(df, path, partition_by, mode="errorifexists")
    return spark.read.schema(df.schema).parquet(path), path


def _delete(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hpath, True)


def unstage(df: DataFrame, path: str) -> None:
    """Delete a folder written by ``stage`` (``df`` gives the session's file system).

    A path that ``stage`` did not write in this process is left alone.
    """
    if path in _staged:
        _staged.remove(path)
        _delete(df.sparkSession, path)


def release(spark: SparkSession, keep: Sequence[str] = ()) -> int:
    """Delete all folders staged by this process except ``keep``; return how many."""
    gone = [path for path in _staged if path not in set(keep)]
    for path in gone:
        _staged.remove(path)
        _delete(spark, path)
    return len(gone)


@contextmanager
def released(spark: SparkSession) -> Iterator[None]:
    """Remove what is staged inside the block when it ends.

    Write or collect the results inside the block: afterwards their staged
    input is gone.
    """
    before = list(_staged)
    try:
        yield
    finally:
        release(spark, keep=before)
