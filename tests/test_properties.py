"""Properties of the exact-arithmetic helpers over generated inputs.

Each example is a batch of generated rows evaluated in one Spark job and
compared with exact rational arithmetic in Python.
"""

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.functions.columns import crores, in_units, pct, round_ratio
from loanlens.operators.ranking import equal_count_bucket

SETTINGS = settings(max_examples=15, deadline=None)


def _half_away(fr: Fraction, places: int) -> float:
    scaled = abs(fr) * 10**places
    whole = scaled.numerator // scaled.denominator
    k = whole + (1 if scaled - whole >= Fraction(1, 2) else 0)
    return (k if fr >= 0 else -k) / 10**places


longs = st.integers(min_value=-(10**12), max_value=10**12)
positive = st.integers(min_value=1, max_value=10**9)


@SETTINGS
@given(st.lists(st.tuples(longs, positive), min_size=1, max_size=60), st.integers(min_value=0, max_value=4))
def test_round_ratio_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.x for r in df.select(round_ratio("a", "b", places).alias("x")).collect()]
    assert got == [_half_away(Fraction(a, b), places) for a, b in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10**9), positive), min_size=1, max_size=60))
def test_pct_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.x for r in df.select(pct("a", "b").alias("x")).collect()]
    assert got == [_half_away(Fraction(100 * a, b), 2) for a, b in pairs]


# Amounts in paise up to ten thousand crore, either sign.
paise = st.integers(min_value=-(10**13), max_value=10**13)


@SETTINGS
@given(st.lists(paise, min_size=1, max_size=60))
def test_money_units_are_exact(spark, amounts):
    rows = [(Decimal(p).scaleb(-2),) for p in amounts]
    df = spark.createDataFrame(rows, "v decimal(18,2)")
    got = df.select(crores("v").alias("cr"), in_units("v", 100_000).alias("lakh")).collect()
    assert [r.cr for r in got] == [_half_away(Fraction(p, 100 * 10**7), 2) for p in amounts]
    assert [r.lakh for r in got] == [_half_away(Fraction(p, 100 * 10**5), 2) for p in amounts]


@SETTINGS
@given(st.integers(min_value=1, max_value=500), st.integers(min_value=1, max_value=12))
def test_equal_count_buckets_are_ntile(spark, n, buckets):
    df = spark.range(1, n + 1).withColumnRenamed("id", "r")
    got = [r.b for r in df.select(equal_count_bucket(F.col("r"), n, buckets).alias("b")).orderBy("r").collect()]
    size, extra = divmod(n, buckets)
    want = []
    for b in range(1, buckets + 1):
        want += [b] * (size + (1 if b <= extra else 0))
    assert got == want
