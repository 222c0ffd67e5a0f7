"""Properties that must hold between reports, and under any partitioning."""

import pytest
from pyspark.sql import functions as F

from loanlens.plans.portfolio import reports as p
from loanlens.plans.risk import reports as r
from loanlens.plans.timeline import reports as t
from loanlens.plans.trends import reports as tr
from loanlens.plans.tutorial import reports as tu
from loanlens.sources.book import Book
from loanlens.sources.tables import read_table
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return sf_dir(request.param)


def _sum(df, c):
    return df.agg(F.sum(c)).collect()[0][0] or 0


def test_segments_add_up_to_the_joined_book(spark, folder):
    b = Book(spark, folder)
    joined = b.loans("customer_id").join(b.customers(), "customer_id").count()
    for job in (r.risk_by_age, r.risk_by_income, r.risk_by_employment_income, r.risk_by_income_as_published):
        assert _sum(job(spark, folder), "total_loans") == joined, job.__name__
    borrowers = b.loans("customer_id").select("customer_id").distinct().join(b.customers(), "customer_id").count()
    assert _sum(r.risk_by_credit_score(spark, folder), "total_customers") == borrowers


def test_portfolio_parts_add_up(spark, folder):
    total = p.portfolio_scale(spark, folder).collect()[0].total_loans
    assert _sum(p.portfolio_status_distribution(spark, folder), "loan_count") == total
    assert _sum(p.portfolio_risk_concentration(spark, folder), "total_loans") == total
    assert _sum(t.time_cohort_defaults(spark, folder), "total_loans") == total


def test_last_running_value_is_the_grand_total(spark, folder):
    counts = tu.cumulative_loan_count_job(spark, folder).orderBy("disbursement_month").collect()
    loans = read_table(spark, folder, "tutorial_loans")
    with_month = loans.where(F.col("disbursement_date").isNotNull()).count()
    assert counts[-1].cumulative_loan_count == with_month
    assert all(a.cumulative_loan_count <= b.cumulative_loan_count for a, b in zip(counts, counts[1:]))


@pytest.mark.parametrize(
    "job",
    [r.risk_by_credit_score, r.risk_customer_priority, t.time_cumulative_loss, tr.customer_full_ranking,
     tr.top_decile_customers, tu.customer_amount_quartiles_job, tu.top_defaulters_by_state_job],
    ids=lambda j: j.__name__,
)
def test_same_result_under_other_partitionings(spark, job):
    folder = sf_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(x) for x in job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_vintage_curves_end_at_each_cohorts_dated_defaults(spark, folder):
    curves = tr.vintage_curves_job(spark, folder)
    last = curves.groupBy("cohort_month").agg(F.max_by("cumulative_defaults", "months_on_book").alias("c"))
    loans = Book(spark, folder).loans("disbursement_date", "default_date", "loan_status")
    dated = (
        loans.where((F.col("loan_status") == "Defaulted") & F.col("default_date").isNotNull())
        .groupBy(F.date_format("disbursement_date", "yyyy-MM").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    got = {r.cohort_month: r.c for r in last.collect() if r.c}
    assert got == {r.cohort_month: r.c for r in dated.collect()}
    rows = curves.collect()
    assert all(r.cumulative_defaults <= r.loans for r in rows)


def test_state_shares_add_up_and_the_index_is_bounded(spark, folder):
    rows = tr.state_exposure_concentration_job(spark, folder).collect()
    assert abs(sum(r.exposure_share_pct for r in rows) - 100) <= 0.005 * len(rows) + 1e-9
    assert len({r.hhi for r in rows}) == 1
    assert 10000 / len(rows) - 0.01 <= rows[0].hhi <= 10000
    joined = Book(spark, folder).loans("customer_id").join(Book(spark, folder).customers("city_id"), "customer_id")
    assert sum(r.loans for r in rows) == joined.count()


def test_first_and_repeat_loans_split_the_book(spark, folder):
    rows = {r.loan_sequence: r for r in tr.repeat_borrower_defaults_job(spark, folder).collect()}
    loans = Book(spark, folder).loans("customer_id")
    assert rows["first loan"].loans == loans.select("customer_id").distinct().count()
    assert sum(r.loans for r in rows.values()) == loans.count()


def test_debt_to_income_bands_cover_every_joined_borrower(spark, folder):
    rows = tr.debt_to_income_risk_job(spark, folder).collect()
    b = Book(spark, folder)
    per = b.loans("customer_id").groupBy("customer_id").count().join(b.customers(), "customer_id")
    assert sum(r.borrowers for r in rows) == per.count()
    assert sum(r.loans for r in rows) == _sum(per, "count")
