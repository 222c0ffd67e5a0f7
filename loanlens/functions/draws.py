"""Reproducible random draws as column expressions.

Every draw is a hash of the row's key, a seed and a salt (one salt per
attribute), so the same row gets the same value on any cluster size,
partitioning or row order, and different salts give independent draws.
``F.rand(seed)`` would change with the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.columns import col

_MASK53 = (1 << 53) - 1


def bits(key: Column | str, seed: int, salt: int) -> Column:
    """53 uniform bits from (key, seed, salt) as a non-negative long."""
    return F.xxhash64(F.lit(seed), F.lit(salt), col(key)).bitwiseAND(F.lit(_MASK53))


def uniform(key: Column | str, seed: int, salt: int) -> Column:
    """Uniform double in [0, 1)."""
    return bits(key, seed, salt).cast("double") / F.lit(float(1 << 53))


def uniform_int(key: Column | str, seed: int, salt: int, low: int | Column, high: int | Column) -> Column:
    """Uniform integer in [low, high], both inclusive."""
    lo = F.lit(low) if isinstance(low, int) else low
    hi = F.lit(high) if isinstance(high, int) else high
    return (lo + F.pmod(bits(key, seed, salt), hi - lo + 1)).cast("long")


def uniform_amount(key: Column | str, seed: int, salt: int, low: Column | float, high: Column | float) -> Column:
    """Uniform two-place amount in [low, high], as a double."""
    lo = (F.lit(low) if isinstance(low, (int, float)) else low) * 100
    hi = (F.lit(high) if isinstance(high, (int, float)) else high) * 100
    cents = uniform_int(key, seed, salt, lo.cast("long"), hi.cast("long"))
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").cast("double")


def weighted_choice(
    key: Column | str, seed: int, salt: int, values: Sequence[str], weights: Sequence[int]
) -> Column:
    """One of ``values`` with probability proportional to its integer weight."""
    total = sum(weights)
    slot = F.pmod(bits(key, seed, salt), F.lit(total))
    expr, upper = None, 0
    for v, w in zip(values, weights):
        if w <= 0:
            continue
        upper += w
        cond = slot < upper
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def pick(key: Column | str, seed: int, salt: int, values: Sequence) -> Column:
    """A uniformly chosen element of a short literal list."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(bits(key, seed, salt), F.lit(len(values))) + 1).cast("int"))
