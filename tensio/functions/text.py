"""Text helpers, all JVM-side expressions (no Python UDFs)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def extract_digits(x) -> Column:
    """All digits of ``x`` read as an integer; null when there are none.

    ``'Tour 3'`` gives 3, ``'Phase complémentaire'`` gives null.
    """
    return F.regexp_replace(_c(x), r"\D", "").try_cast("int")


def squish(x) -> Column:
    """Carriage returns and newlines to spaces, then trim and collapse white space."""
    spaced = F.regexp_replace(_c(x), r"[\r\n]", " ")
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))


def _fold_table() -> tuple[str, str]:
    """Accented Latin letters and their base letter, derived from Unicode.

    Every letter of the Latin blocks beyond ASCII whose canonical
    decomposition starts with an ASCII letter maps to that letter.
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()



def fold_accents(x) -> Column:
    """Replace accented letters by their base letter (``'Bassin Côte'`` → ``'Bassin Cote'``)."""
    return F.translate(_c(x), _FOLD_SRC, _FOLD_DST)


def slugify(x) -> Column:
    """File-safe name: accents folded, other characters to ``_``, edges stripped, case kept."""
    folded = fold_accents(x)
    underscored = F.regexp_replace(folded, r"[^A-Za-z0-9_-]+", "_")
    return F.regexp_replace(underscored, r"^_+|_+$", "")


def ci_in(x, values) -> Column:
    """Case-insensitive membership of ``x`` in ``values``; null ``x`` never matches."""
    lowered = sorted({v.lower() for v in values})
    return F.coalesce(F.lower(_c(x)).isin(lowered), F.lit(False))
