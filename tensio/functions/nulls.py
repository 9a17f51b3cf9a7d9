"""Column helpers with explicit null, division and rounding rules.

The measures follow spreadsheet semantics that differ from SQL defaults:

* a sum that skips missing values is 0 over an empty or all-null group (``sum0``);
* a ratio with a zero or null denominator is null (``ratio``);
* rounding is half-up on the exact decimal value of the number (``round_half_up``),
  so 0.125 rounds to 0.13 whatever its binary representation, and a quotient that
  lies exactly between two values rounds up at any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sum0(x) -> Column:
    """Sum of the non-null values as a double, 0 when there are none."""
    return F.coalesce(F.sum(_c(x).cast("double")), F.lit(0.0))


def ratio(num, den) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or either side is null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


# division in doubles may leave a quotient below its exact value by less than this share
DIVISION_ERROR = 1e-12


def round_half_up(x, digits: int) -> Column:
    """Round half-up on the exact decimal value, returned as a double."""
    return F.round((_c(x) * (1 + DIVISION_ERROR)).cast("decimal(38,13)"), digits).cast("double")
