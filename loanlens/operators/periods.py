"""Period series: running totals, neighbouring periods and gap-free spines.

Inputs here are already reduced to one row per period (month, quarter,
day) by a grouped aggregate, so they hold at most a few thousand rows even
for a very large book.  Windows over them without ``partitionBy`` therefore
run in one small task by design; callers must aggregate first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import col


def _spec(order: str | Column, by: Sequence[str] = ()) -> Window:
    w = Window.orderBy(col(order))
    return Window.partitionBy(*by).orderBy(col(order)) if by else w


def running_sum(value: str | Column, order: str | Column, by: Sequence[str] = ()) -> Column:
    """Sum of ``value`` over this and all earlier rows (a ROWS frame)."""
    return F.sum(col(value)).over(_spec(order, by).rowsBetween(Window.unboundedPreceding, 0))


def remaining_sum(value: str | Column, order: str | Column, by: Sequence[str] = ()) -> Column:
    """Sum of ``value`` over this and all later rows."""
    return F.sum(col(value)).over(_spec(order, by).rowsBetween(0, Window.unboundedFollowing))


def previous(value: str | Column, order: str | Column, offset: int = 1, by: Sequence[str] = ()) -> Column:
    """``value`` of the row ``offset`` places earlier; NULL where none."""
    return F.lag(col(value), offset).over(_spec(order, by))


def following(value: str | Column, order: str | Column, offset: int = 1, by: Sequence[str] = ()) -> Column:
    """``value`` of the row ``offset`` places later; NULL where none."""
    return F.lead(col(value), offset).over(_spec(order, by))


def total(value: str | Column) -> Column:
    """Sum of ``value`` over all rows of a small reduced table."""
    return F.sum(col(value)).over(Window.partitionBy())


def month_index(month: str | Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` key, for calendar distances."""
    m = col(month)
    return (F.substring(m, 1, 4).cast("long") * 12 + F.substring(m, 6, 2).cast("long") - 1)


def month_of_index(index: str | Column) -> Column:
    """Inverse of :func:`month_index`."""
    i = col(index)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def month_spine(counts: DataFrame, month: str = "month") -> DataFrame:
    """Every ``yyyy-MM`` from the first to the last month of ``counts``.

    Built from the two ends with ``sequence``/``explode`` in one small task.
    """
    ends = counts.agg(F.min(month_index(month)).alias("_lo"), F.max(month_index(month)).alias("_hi"))
    idx = ends.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("_i"))
    return idx.select(month_of_index("_i").alias(month))
