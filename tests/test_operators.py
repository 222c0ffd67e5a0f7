"""Operators against brute-force Python on small rows built here.

The rows are made up for the tests.  They include the awkward cases: ties,
NULLs, negative amounts, and one group holding a third of all rows, spread
over several partitions so the distributed paths (range partitions,
per-partition offsets) are really taken.
"""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loanlens.functions.bands import CREDIT_SCORE, band, band_order
from loanlens.functions.columns import pct, pct_change, round_ratio
from loanlens.operators import layout
from loanlens.operators.periods import month_spine
from loanlens.operators.ranking import (
    count_decreases,
    equal_count_bucket,
    global_rank,
    running_sums,
    tie_ranks,
    top_k,
    top_n_per_group,
)
from loanlens.operators.statistics import fetch_one


@pytest.fixture(scope="module")
def skewed(spark):
    """3,000 rows; group 'hot' holds a third of them; values tie often."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else f"g{rnd.randrange(40)}"
        rows.append((i, g, rnd.randrange(50)))
    return rows, spark.createDataFrame(rows, "id long, grp string, v long").repartition(8)


def _half_away(fr: Fraction, places: int) -> float:
    scaled = abs(fr) * 10**places
    k = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return (k if fr >= 0 else -k) / 10**places


def test_global_rank_numbers_every_row(spark, skewed):
    rows, df = skewed
    got = {r.id: r.pos for r in global_rank(df, [F.desc("v"), F.asc("id")], "pos").collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])))}
    assert got == want


def test_global_rank_within_groups(spark, skewed):
    rows, df = skewed
    df = df.withColumn("grp", F.when(F.col("grp") != "hot", F.col("grp")))
    got = {r.id: r.pos for r in global_rank(df, [F.asc("v"), F.asc("id")], "pos", ["grp"]).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want |= {r[0]: i for i, r in enumerate(own, 1)}
    assert got == want


def test_running_sums_within_groups(spark, skewed):
    rows, df = skewed
    out = running_sums(df.withColumn("one", F.lit(1)), [F.asc("v"), F.asc("id")], ["grp"], {"n": "one", "w": "v"}).collect()
    got = {r.id: (r.n, r.w) for r in out}
    want = {}
    for g in {r[1] for r in rows}:
        n = w = 0
        for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0])):
            n, w = n + 1, w + r[2]
            want[r[0]] = (n, w)
    assert got == want


def test_tie_ranks_match_sql_rank_and_dense_rank(spark, skewed):
    rows, df = skewed
    got = {r.id: (r["rank"], r["dense_rank"]) for r in tie_ranks(df, "v", ["grp"]).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        vals = [r[2] for r in rows if r[1] == g]
        distinct = sorted(set(vals), reverse=True)
        for r in rows:
            if r[1] == g:
                want[r[0]] = (sum(1 for x in vals if x > r[2]) + 1, distinct.index(r[2]) + 1)
    assert got == want


@pytest.mark.parametrize("n,buckets", [(1, 4), (3, 4), (10, 4), (11, 3), (3000, 7)])
def test_equal_count_bucket_is_ntile(spark, n, buckets):
    df = spark.range(1, n + 1).withColumnRenamed("id", "r")
    got = [r.b for r in df.select(equal_count_bucket("r", n, buckets).alias("b")).orderBy("r").collect()]
    # SQL ntile: the first n % buckets groups get one row more.
    size, extra = divmod(n, buckets)
    want = []
    for b in range(1, buckets + 1):
        want += [b] * (size + (1 if b <= extra else 0))
    assert got == want


def test_top_n_per_group_keeps_n_of_the_hot_group(spark, skewed):
    rows, df = skewed
    got = {(r.grp, r.id, r.rank) for r in top_n_per_group(df, ["grp"], [F.desc("v"), F.asc("id")], 3).collect()}
    want = set()
    for g in {r[1] for r in rows}:
        best = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))[:3]
        want |= {(g, r[0], i + 1) for i, r in enumerate(best)}
    assert got == want


def test_top_k_orders_and_numbers(spark, skewed):
    rows, df = skewed
    got = [(r.id, r.k) for r in top_k(df, 5, [F.desc("v"), F.asc("id")], "k").collect()]
    want = [(r[0], i + 1) for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[0]))[:5])]
    assert sorted(got, key=lambda x: x[1]) == want


def test_count_decreases_across_partitions(spark):
    rnd = random.Random(3)
    vals = [rnd.randrange(100) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(vals)), "t long, v long").repartition(5)
    row = count_decreases(df, "t", "v").collect()[0]
    assert row.rows_checked == 500
    assert row.decreases == sum(1 for a, b in zip(vals, vals[1:]) if b < a)


def test_round_ratio_halves_away_from_zero(spark):
    cases = [(1, 8), (-1, 8), (5, 2), (-5, 2), (1, 3), (2, 3), (0, 7), (12345, 1000), (-12345, 1000), (7, 0)]
    df = spark.createDataFrame(cases, "a long, b long")
    got = [r.x for r in df.select(round_ratio("a", "b", 2).alias("x")).collect()]
    want = [None if b == 0 else _half_away(Fraction(a, b), 2) for a, b in cases]
    assert got == want


def test_pct_and_pct_change(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 5), (3, None), (None, 4)], "a long, b long")
    got = [(r.p, r.c) for r in df.select(pct("a", "b").alias("p"), pct_change("a", "b").alias("c")).collect()]
    want = [
        (33.33, -66.67),
        (66.67, -33.33),
        (0.0, -100.0),
        (None, None),
        (None, None),
    ]
    assert got == want


def test_money_sums_are_exact(spark):
    # 0.1 + 0.2 style amounts: summed as doubles they drift, as decimals they do not.
    df = spark.createDataFrame([(0.1,), (0.2,), (-0.3,), (1e9 + 0.01,)], "x double")
    (s,) = fetch_one(df.agg(F.sum(F.col("x").cast("decimal(18,2)"))))
    assert s == Decimal("1000000000.01")


def test_band_labels_nulls_and_order(spark):
    df = spark.createDataFrame([(599,), (600,), (650,), (651,), (750,), (751,), (None,)], "s long")
    got = df.select(band("s", CREDIT_SCORE).alias("b"), band_order(band("s", CREDIT_SCORE), CREDIT_SCORE).alias("o")).collect()
    assert [(r.b, r.o) for r in got] == [
        ("<600", 0), ("600-650", 1), ("600-650", 1), ("651-700", 2), ("701-750", 3), ("750+", 4), (None, 5)
    ]


def _plan(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_month_spine_fills_gaps_and_handles_empty(spark):
    df = spark.createDataFrame([("2023-11",), ("2024-02",)], "month string")
    assert [r.month for r in month_spine(df).collect()] == ["2023-11", "2023-12", "2024-01", "2024-02"]
    assert month_spine(df.where(F.lit(False))).count() == 0


def test_fetch_one_rejects_more_than_one_row(spark):
    with pytest.raises(ValueError):
        fetch_one(spark.range(2))


def test_book_collapses_a_hot_group_of_copies(spark, tmp_path):
    from loanlens.sources.book import Book
    from loanlens.sources.tables import SCHEMAS

    # Loan 1 is delivered 1,000 times (a third of all rows); the others once.
    names = [f.name for f in SCHEMAS["loans"].fields]
    base = {n: None for n in names}
    rows = []
    for i in range(3000):
        lid = 1 if i < 1000 else i
        rows.append(tuple({**base, "loan_id": lid, "customer_id": lid % 17, "loan_amount": 100.0 + lid}[n] for n in names))
    spark.createDataFrame(rows, SCHEMAS["loans"]).repartition(6).write.parquet(str(tmp_path / "loans.parquet"))
    got = Book(spark, str(tmp_path)).loans("customer_id", "loan_amount").collect()
    assert len(got) == 2001
    assert len({r.loan_id for r in got}) == 2001


def test_repeat_borrower_split_with_a_hot_borrower(spark):
    import datetime as dt

    from loanlens.plans.trends.reports import repeat_borrower_defaults

    # Borrower 0 holds a third of the loans; dates repeat so ties are common.
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        cust = 0 if i % 3 == 0 else rnd.randrange(1, 400)
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randrange(60))
        rows.append((i, cust, day, "Defaulted" if rnd.random() < 0.2 else "Active"))
    df = spark.createDataFrame(rows, "loan_id long, customer_id long, disbursement_date date, loan_status string")
    got = {r.loan_sequence: (r.loans, r.defaulted_loans) for r in repeat_borrower_defaults(df.repartition(8)).collect()}
    first = {}
    for lid, cust, day, _ in rows:
        if cust not in first or (day, lid) < first[cust]:
            first[cust] = (day, lid)
    first_ids = {lid for _, lid in first.values()}
    want = {"first loan": [0, 0], "repeat loan": [0, 0]}
    for lid, _, _, status in rows:
        w = want["first loan" if lid in first_ids else "repeat loan"]
        w[0] += 1
        w[1] += status == "Defaulted"
    assert got == {k: tuple(v) for k, v in want.items()}


def test_larger_tables_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_A_TASK", 100)
    rows = layout.dealt_by(spark.range(5000).selectExpr("id % 1000 as k"), "k").withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(r.task for r in rows).values()) < 300
    assert len({(r.k, r.task) for r in rows}) == 1000
