"""Dense row numbering in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
``running_offset`` gives each row the sum of a count column over all earlier
rows (an exclusive running sum) in the order of a unique integral column,
computed in fixed chunks of that column the same way as the fill-down
(``tensio.operators.fill``):

1. per chunk, the total of the count column (one row per chunk);
2. per chunk, the running total of all earlier chunks (a window over the
   small chunk table);
3. inside each chunk, a running sum over at most ``chunk_rows`` rows, plus
   the chunk's start.

No task ever holds more than one chunk, whatever the table size.

``number_rows`` numbers rows in any order of columns: they are dealt into ranges of
that order, and each range starts where the one before ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensio.operators.fill import DEFAULT_CHUNK_ROWS
from tensio.operators.staging import stage


def running_offset(df: DataFrame, order_by: str, count: str, output: str,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``output`` = sum of ``count`` over the rows with a smaller ``order_by``.

    ``order_by`` must be a non-null integral column, unique over ``df``;
    ``count`` a non-null integral column. The first row gets 0.
    """
    chunk = "__num_chunk"
    base = df.withColumn(chunk, F.expr(f"`{order_by}` div {int(chunk_rows)}"))
    totals = base.groupBy(chunk).agg(F.sum(count).alias("__num_total"))
    earlier_chunks = Window.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(chunk, F.coalesce(F.sum("__num_total").over(earlier_chunks),
                                             F.lit(0)).cast("bigint").alias("__num_start"))
    earlier_rows = Window.partitionBy(chunk).orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, -1)
    within = base.withColumn("__num_in", F.coalesce(F.sum(count).over(earlier_rows), F.lit(0)))
    # one row per chunk; its size is known only at run time, so the join is
    # left to adaptive execution, which broadcasts it from the measured size
    out = within.join(starts, [chunk], "left")
    return (out.withColumn(output, (F.col("__num_start") + F.col("__num_in")).cast("bigint"))
            .drop(chunk, "__num_start", "__num_in"))


def number_rows(df: DataFrame, order: Sequence[Column], output: str) -> DataFrame:
    """Add ``output`` = 1, 2, 3 ... in the given order; equal rows are numbered in any order."""
    part, start = "__num_range", "__num_start"
    # written once: dealing the rows out again could cut the ranges elsewhere
    ranged, _ = stage(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranges")
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(part).agg(F.count("*").alias(start)).select(
        part, F.coalesce(F.sum(start).over(earlier), F.lit(0)).alias(start))
    own = F.row_number().over(Window.partitionBy(part).orderBy(*order))
    return ranged.withColumn(output, own).join(starts, part).withColumn(
        output, (F.col(output) + F.col(start)).cast("bigint")).drop(part, start)
