"""Run a function over Arrow batches inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_ROWS = 512
SLICE_BYTES = 4 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores more as make it none of ``df``'s columns."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, rows: int = SLICE_ROWS,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of at most ``rows`` rows and about ``size`` bytes (one row at least)."""
    if batch.num_rows:
        step = max(1, min(rows, int(size * batch.num_rows / max(1, batch.nbytes))))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
               schema: str | StructType) -> DataFrame:
    """Apply ``make()`` to every slice of ``df``'s rows.

    ``make`` runs once per task, so what it builds (models, caches) is shared
    by the slices of that task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch):
                yield work(part)

    return df.mapInArrow(run, schema)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
