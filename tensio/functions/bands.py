"""Pressure bands used by the maps.

Bands are half-open intervals [a, b). The labels are kept exactly as the
maps show them although they misdescribe the edges ('≤1' is below 1 and
'>10' is 10 or more).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (upper edge, label, marker size) in increasing order; the last band is open.
BANDS = [
    (1.0, "≤1", 2),
    (5.0, "1 à 4", 4),
    (8.0, "5 à 7", 8),
    (10.0, "8 à 9", 12),
    (float("inf"), ">10", 16),
]

# Legend order of the bands, highest first.


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def band_label(x) -> Column:
    """Band label of a ratio; null, NaN and +infinity give null."""
    c = _c(x)
    expr = None
    for edge, label, _ in BANDS:
        cond = c < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(~F.isnan(c), expr)


def band_size(x) -> Column:
    """Marker size of a ratio's band; null when the band is null."""
    c = _c(x)
    expr = None
    for edge, _, size in BANDS:
        cond = c < F.lit(edge)
        expr = F.when(cond, F.lit(size)) if expr is None else expr.when(cond, F.lit(size))
    return F.when(~F.isnan(c), expr)
