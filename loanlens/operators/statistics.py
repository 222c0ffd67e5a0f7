"""Book-wide statistics that later steps compare rows against.

A statistic such as a mean or a row count is a one-row aggregate.  Used as
a scalar subquery, Spark plans a separate copy for each place it appears
(and again for the scan's data filters), so one mean can cost several
passes over the input.  :func:`fetch_one` runs the aggregate once and
returns its single row to the driver; callers pass the values on as
literals.  The row is bounded by construction: one aggregate row, however
large the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


def fetch_one(aggregate: DataFrame) -> Row:
    """The single row of a global aggregate (``df.agg(...)`` without keys)."""
    rows = aggregate.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one aggregate row, got {len(rows)}")
    return rows[0]
