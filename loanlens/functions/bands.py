"""Ordered labels for numeric ranges (segments).

A band ladder is written once as data and turned into two expressions: the
label (first matching band; NULL when nothing matches) and its ordinal for
sorting.  Each edge carries its own open/closed flag because the published
bands mix ``< 300000`` with ``between 300000 and 600000``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.columns import col


@dataclass(frozen=True)
class Band:
    label: str
    low: float | None = None  # None: unbounded below
    high: float | None = None  # None: unbounded above
    low_inclusive: bool = True
    high_inclusive: bool = True

    def test(self, value: Column) -> Column:
        cond = F.lit(True)
        if self.low is not None:
            cond = cond & ((value >= self.low) if self.low_inclusive else (value > self.low))
        if self.high is not None:
            cond = cond & ((value <= self.high) if self.high_inclusive else (value < self.high))
        return cond


def band(value: Column | str, bands: tuple[Band, ...]) -> Column:
    """Label of the first band containing ``value``; NULL if none does."""
    v = col(value)
    expr = None
    for b in bands:
        expr = F.when(b.test(v), F.lit(b.label)) if expr is None else expr.when(b.test(v), F.lit(b.label))
    return expr


def band_order(label: Column | str, bands: tuple[Band, ...]) -> Column:
    """Position of a band label in its ladder, for sorting; NULL labels last."""
    lab = col(label)
    expr = None
    for i, b in enumerate(bands):
        expr = F.when(lab == b.label, F.lit(i)) if expr is None else expr.when(lab == b.label, F.lit(i))
    return expr.otherwise(F.lit(len(bands)))


# Loan size bands, on loan_amount as stored (rupee sign in the labels).
LOAN_SIZE = (
    Band("Small (<₹3L)", high=300000, high_inclusive=False),
    Band("Medium (₹3L-₹6L)", low=300000, high=600000),
    Band("Large (>₹6L)", low=600000, low_inclusive=False),
)

# Credit score bands: below 600, three inclusive middle bands, above 750.
CREDIT_SCORE = (
    Band("<600", high=600, high_inclusive=False),
    Band("600-650", low=600, high=650),
    Band("651-700", low=651, high=700),
    Band("701-750", low=701, high=750),
    Band("750+", low=750, low_inclusive=False),
)

# Age bands: below 25, three inclusive middle bands, above 60.
AGE = (
    Band("18-24", high=25, high_inclusive=False),
    Band("25-35", low=25, high=35),
    Band("36-45", low=36, high=45),
    Band("46-60", low=46, high=60),
    Band("60+", low=60, low_inclusive=False),
)

# Income bands, contiguous: every income falls in exactly one.
INCOME = (
    Band("<3L", high=300000, high_inclusive=False),
    Band("3L-6L", low=300000, high=600000),
    Band("6L-12L", low=600000, high=1200000, low_inclusive=False),
    Band("12L+", low=1200000, low_inclusive=False),
)

# Income bands as published: '6L-12L' starts at 600001, leaving a gap.
INCOME_AS_PUBLISHED = (
    Band("<3L", high=300000, high_inclusive=False),
    Band("3L-6L", low=300000, high=600000),
    Band("6L-12L", low=600001, high=1200000),
    Band("12L+", low=1200000, low_inclusive=False),
)

# Health label of a portfolio, on the rounded default rate.
HEALTH = (
    Band("HEALTHY", high=5, high_inclusive=False),
    Band("MODERATE RISK", low=5, high=10, high_inclusive=False),
    Band("HIGH RISK", low=10, high=15, high_inclusive=False),
    Band("CRITICAL", low=15),
)

# Risk label of a disbursement cohort, same cuts as HEALTH.
COHORT_RISK = (
    Band("Normal", high=5, high_inclusive=False),
    Band("Warning", low=5, high=10, high_inclusive=False),
    Band("High Risk", low=10, high=15, high_inclusive=False),
    Band("Severe Crisis", low=15),
)
