"""Reference SQL of the queries, for checking the Spark plans with DuckDB.

Each ``<query>.sql`` file beside the query's module states, in plain SQL over
the input tables registered as views under their table names, what the
query returns. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("tensio.plans", "tensio.sources")


def sql_files() -> dict[str, str]:
    """Map of query name → reference SQL text."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
