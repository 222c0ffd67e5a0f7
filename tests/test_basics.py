import pytest
from pyspark.sql import functions as F

from loanlens.plans import query_sql
from loanlens.plans.basics import queries as q
from loanlens.sources.book import Book
from tests.conftest import sf_dir
from tests.oracle import compare

# (job, result order is promised)
CASES = [
    (q.distinct_loans, False),
    (q.loans_by_status_class, False),
    (q.defaults_by_region_sql, False),
    (q.table_columns_and_rows, False),
    (q.loan_terms, False),
    (q.defaulted_international_loans, False),
    (q.mid_size_loans_2023, False),
    (q.customers_missing_employment, False),
    (q.at_risk_loans, False),
    (q.borrowers_by_credit_band, True),
    (q.institutions_with_valid_placement, False),
    (q.brackets_above_average, False),
    (q.loans_above_average, False),
    (q.status_share_of_loans, False),
    (q.repeat_borrowers, False),
    (q.loans_with_borrowers, False),
    (q.loans_by_institution_type, False),
    (q.loans_by_region_and_tier, False),
    (q.borrowers_with_default, False),
    (q.loan_book_totals, False),
    (q.loans_by_purpose_and_program, False),
    (q.loans_by_term_years, False),
    (q.default_dates_by_status, False),
    (q.amount_by_purpose, False),
    (q.amount_range_by_status, False),
    (q.reach_by_purpose, False),
    (q.defaulting_borrowers_by_institution, False),
    (q.status_counts_by_program, False),
    (q.at_risk_amount_by_purpose, False),
    (q.default_rate_by_year, False),
    (q.institution_positions, False),
    (q.largest_loans_by_purpose, False),
    (q.running_amount_by_program, False),
    (q.running_loans_by_month_status, False),
    (q.purpose_share_of_amount, False),
    (q.yearly_loan_change, False),
    (q.monthly_defaults_lag_two, False),
    (q.remaining_amount_by_year, False),
    (q.next_year_loans, False),
    (q.institution_default_ranks, False),
    (q.income_quintiles, False),
    (q.first_last_loan_by_institution, False),
    (q.institutions_by_placement, True),
    (q.borrowers_by_age_band, True),
    (q.highest_rate_loans, True),
    (q.monthly_ledger, False),
    (q.loan_interest_estimate, False),
    (q.average_rate_by_program, False),
    (q.value_by_status_units, False),
    (q.yearly_loan_pct_change, False),
    (q.monthly_defaults_zero_filled, False),
    (q.loans_by_month, False),
    (q.days_to_default_by_purpose, False),
    (q.borrowers_by_joining_year, False),
    (q.early_defaults, False),
    (q.loans_by_weekday, False),
    (q.tutorial_disbursement_dates, False),
    (q.clamped_credit_scores, False),
    (q.borrowers_by_place, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, ordered, scale):
    folder = sf_dir(scale)
    ok, why = compare(job(spark, folder), query_sql(job.__name__), folder, ordered)
    assert ok, why


def test_every_basic_job_has_sql_or_a_check():
    checked = {c[0].__name__ for c in CASES} | {"audit_sample", "overdue_loan_sample"}
    jobs = {n for n, f in vars(q).items() if callable(f) and not n.startswith("_") and f.__module__ == q.__name__}
    assert jobs <= checked


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overdue_sample_is_overdue_and_sized(spark, scale):
    folder = sf_dir(scale)
    got = q.overdue_loan_sample(spark, folder).collect()
    overdue = Book(spark, folder).loans("customer_id", "loan_amount", "loan_status").where(
        F.col("loan_status") == "Overdue"
    ).select("loan_id", "customer_id", "loan_amount")
    every = {tuple(r) for r in overdue.collect()}
    assert len(got) == min(10, len(every))
    assert len({r.loan_id for r in got}) == len(got)
    assert {tuple(r) for r in got} <= every


def test_audit_sample_is_reproducible_and_near_its_fraction(spark):
    folder = sf_dir("sf0.01")
    a = {r.loan_id for r in q.audit_sample(spark, folder, fraction=0.05).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.loan_id for r in q.audit_sample(spark, folder, fraction=0.05).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    n = Book(spark, folder).loans("loan_status").count()
    assert a == b
    assert abs(len(a) / n - 0.05) < 0.01
    # A larger fraction keeps every loan of a smaller one (same draws).
    c = {r.loan_id for r in q.audit_sample(spark, folder, fraction=0.10).collect()}
    assert a <= c
