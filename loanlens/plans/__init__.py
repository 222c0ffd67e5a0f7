"""Reports and jobs built from the operators, one subpackage per study.

Beside a report's code, a ``<query>.sql`` file states the same result in
plain SQL over tables registered under their own names; the test suite runs
it in DuckDB and compares.  :func:`query_sql` finds it by query name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def query_sql(name: str) -> str | None:
    """The SQL statement that defines query ``name``, if one is kept."""
    hits = sorted(_HERE.glob(f"*/{name}.sql"))
    return hits[0].read_text() if hits else None


def query_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*/*.sql"))
