"""Column expressions shared by every report.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation and push down
wherever Catalyst allows.

Rounding is the delicate part.  Reports promise "rounded to 2 places,
halves away from zero", computed from exact values.  Doubles cannot hold
most two-place amounts exactly and decimal division rounds its quotient
before a second rounding could happen, so :func:`round_ratio` works on
integers: the ratio ``a / b`` of two exact numbers is rounded as
``sign(a) * floor((2|a| + b) / 2b)`` in the target unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money units of the Indian numbering system.
LAKH = 100_000
CRORE = 10_000_000

# Exact money type: every stored amount has at most two decimal places.
MONEY = "decimal(18,2)"
_WIDE = "decimal(38,0)"


def col(c: Column | str) -> Column:
    """Accept a column name or a column."""
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A stored two-place amount as an exact decimal."""
    return col(c).cast(MONEY)


def round_ratio(
    numerator: Column | str,
    denominator: Column | str | int,
    places: int = 2,
    numerator_places: int = 0,
) -> Column:
    """Exact ``round(numerator / denominator, places)``, halves away from zero.

    ``numerator`` is an integral column, or a decimal with
    ``numerator_places`` decimal places (2 for sums of :func:`money`).
    ``denominator`` is a positive integer, integral column or decimal
    with as many places as the numerator.  The result is
    the double nearest to ``k / 10**places`` for the correctly rounded
    integer ``k``; NULL when either side is NULL or the denominator is 0.
    """
    num = (col(numerator) * F.lit(10**numerator_places)).cast(_WIDE)
    den = F.lit(denominator) if isinstance(denominator, int) else col(denominator)
    den = (den * F.lit(10**numerator_places)).cast(_WIDE)
    twice = (F.abs(num) * F.lit(2 * 10**places)).cast(_WIDE)
    # ``div`` is Spark's exact integral division; the quotient is the rounded
    # result in units of 10**-places, so it always fits a long.
    quotient = F.call_function("div", (twice + den).cast(_WIDE), (den * F.lit(2)).cast(_WIDE))
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    return F.when(den != 0, signed.cast("double") / F.lit(float(10**places)))


def pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` for counts, rounded half away from zero."""
    return round_ratio(col(part) * F.lit(100), whole, places)


def in_units(amount_sum: Column | str, unit: int, places: int = 2) -> Column:
    """An exact two-place money sum expressed in ``unit`` (lakh, crore...)."""
    return round_ratio(amount_sum, unit, places, numerator_places=2)


def crores(amount_sum: Column | str, places: int = 2) -> Column:
    return in_units(amount_sum, CRORE, places)


def lakhs(amount_sum: Column | str, places: int = 2) -> Column:
    return in_units(amount_sum, LAKH, places)


def pct_change(current: Column | str, previous: Column | str, places: int = 2) -> Column:
    """``(current - previous) * 100 / previous``; NULL without a previous value."""
    prev = col(previous)
    return F.when(prev != 0, round_ratio((col(current) - prev) * F.lit(100), prev, places))


def month_key(d: Column | str) -> Column:
    """``yyyy-MM`` of a date column."""
    return F.date_format(col(d), "yyyy-MM")


def text_month(s: Column | str) -> Column:
    """``yyyy-MM`` of a date kept as ISO text: its first seven characters."""
    return F.substring(col(s), 1, 7)


def iso_date(s: Column | str) -> Column:
    """An ISO ``yyyy-MM-dd`` text as a date; NULL when it does not parse."""
    return F.try_to_date(col(s), "yyyy-MM-dd")


def count_where(predicate: Column) -> Column:
    """Rows meeting ``predicate``; 0 (not NULL) on an empty group."""
    return F.count_if(predicate).cast("long")


def sum_money_where(predicate: Column, amount: Column | str = "loan_amount") -> Column:
    """Exact sum of ``amount`` over rows meeting ``predicate``; 0 when none."""
    return F.coalesce(
        F.sum(F.when(predicate, money(amount))), F.lit(0).cast(MONEY)
    )
