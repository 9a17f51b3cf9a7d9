"""Join helpers.

Spreadsheet joins match a missing key to a missing key; SQL equality does not.
``join_ns`` joins on null-safe equality (``<=>``), which Spark still plans as
a hash or sort-merge equi-join.

``join_small`` attaches a lookup table. How it is joined is left to Spark, which
broadcasts a side whose size in bytes is below its threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame



def join_ns(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
            null_safe: bool = True) -> DataFrame:
    """Join on ``keys`` present in both sides, keeping one copy of each key column.

    With ``null_safe`` a null key matches a null key. For ``left`` / ``inner`` /
    ``left_anti`` / ``left_semi`` joins the key columns come from the left side.
    """
    keys = list(keys)
    if not null_safe:
        return left.join(right, on=keys, how=how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, on=cond, how=how)
    if how in ("left_anti", "left_semi", "leftanti", "leftsemi", "anti", "semi"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def join_small(left: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left",
               null_safe: bool = False) -> DataFrame:
    """Join a lookup table on plain equality unless ``null_safe``."""
    return join_ns(left, lookup, keys, how=how, null_safe=null_safe)
