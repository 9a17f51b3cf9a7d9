"""Forward fill ("fill down") of a column in file order, at any scale.

A spreadsheet fill-down carries the last non-null value down the rows of a
file. Done with one window ordered over the whole file, Spark would move every
row into a single task. Here the file order column is cut into fixed-size
chunks of ``chunk_rows`` consecutive positions:

1. inside each chunk, a running ``last(value, ignorenulls)`` window fills the
   chunk from its own rows (a chunk holds at most ``chunk_rows`` rows, so no
   task ever receives more than that, whatever the file size or key skew);
2. a chunk summary (one row per chunk: its last non-null value) is carried
   forward with a running window over chunks, giving each chunk the value in
   force at its start; the summary has ``rows / chunk_rows`` rows;
3. rows still null after step 1 take their chunk's carried value.

Chunks are computed from the order column arithmetically, so the result is
deterministic and a lost task recomputes exactly the same chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensio.operators.joins import join_ns

# small enough that a file of a few million rows keeps every core busy
DEFAULT_CHUNK_ROWS = 1 << 16


def fill_down(df: DataFrame, column: str, order_by: str, within: Sequence[str] = (),
              chunk_rows: int = DEFAULT_CHUNK_ROWS, output: str | None = None) -> DataFrame:
    """Fill null ``column`` with the nearest earlier non-null value.

    ``order_by`` is a non-null integral column giving the file order, unique
    within each ``within`` group (e.g. a sheet); the fill never crosses
    groups, whose key columns must be non-null. Rows
    before the first non-null value stay null. The result is written to
    ``output`` (default: ``column`` itself).
    """
    within = list(within)
    out = output or column
    chunk = "__fill_chunk"
    base = df.withColumn(chunk, F.expr(f"`{order_by}` div {int(chunk_rows)}"))

    in_chunk = Window.partitionBy(*within, chunk).orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tagged = base.withColumn("__fill_in", F.last(column, ignorenulls=True).over(in_chunk))

    # One row per chunk: the value at its last non-null position (null if none).
    summary = base.groupBy(*within, chunk).agg(
        F.max(F.when(F.col(column).isNotNull(), F.struct(F.col(order_by), F.col(column))))
        [column].alias("__fill_last"))
    earlier = Window.partitionBy(*within).orderBy(chunk).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(*within, chunk,
                           F.last("__fill_last", ignorenulls=True).over(earlier).alias("__fill_carry"))

    filled = join_ns(tagged, carry, within + [chunk], how="left", null_safe=False)
    return (filled.withColumn(out, F.coalesce("__fill_in", "__fill_carry"))
            .drop(chunk, "__fill_in", "__fill_carry"))
