import pytest
from loanlens.plans.risk import reports as r
from loanlens.plans.timeline import reports as t

CASES = [
    ("risk_data_check", r.risk_data_check, False),
    ("risk_by_credit_score", r.risk_by_credit_score, True),
    ("risk_by_credit_score_as_published", r.risk_by_credit_score_as_published, True),
    ("risk_by_age", r.risk_by_age, True),
    ("risk_by_income", r.risk_by_income, True),
    ("risk_by_income_as_published", r.risk_by_income_as_published, True),
    ("risk_by_employment_income", r.risk_by_employment_income, True),
    ("risk_by_employment_income_as_published", r.risk_by_employment_income_as_published, True),
    ("risk_customer_priority", r.risk_customer_priority, True),
    ("time_data_check", t.time_data_check, False),
    ("time_default_trend", t.time_default_trend, True),
    ("time_institution_default_timing", t.time_institution_default_timing, True),
    ("time_cohort_defaults", t.time_cohort_defaults, True),
    ("time_cumulative_loss", t.time_cumulative_loss, True),
    ("time_cumulative_loss_as_published", t.time_cumulative_loss_as_published, True),
    ("time_repayment_trends", t.time_repayment_trends, True),
]


LOANS = "loan_id long, customer_id long, loan_status string, loan_amount double"


def test_data_check_of_copies_gaps_and_no_loans(spark):
    # Made-up rows: a copied loan, one without a borrower, one without a status and an amount, one without an id.
    loans = spark.createDataFrame([(1, 10, "Defaulted", 5.0)] * 2 + [(2, None, "Defaulted", 7.0), (3, 10, None, None), (None, 11, "Active", 1.0)], LOANS)
    assert [tuple(x) for x in r.data_check(loans).collect()] == [(3, 2, 2, 1.0, 7.0, 1)]
    assert [tuple(x) for x in r.data_check(loans.limit(0)).collect()] == [(0, 0, 0, None, None, 0)]


def test_data_check_shuffles_no_loans_that_are_distinct(spark):
    loans = spark.createDataFrame([(1, 10, "Defaulted", 5.0), (2, 10, "Active", 7.0)], LOANS)
    checked = r.data_check(loans, distinct=True)
    assert [tuple(x) for x in checked.collect()] == [(2, 1, 1, 5.0, 7.0, 1)]
    assert "hashpartitioning(loan_id" not in checked._jdf.queryExecution().executedPlan().toString()


def test_priority_list_takes_joined_borrowers_as_they_are(spark):
    # Made-up rows: defaults without an amount, without a borrower and of an unknown one; a borrower without a score.
    loans = spark.createDataFrame([
        (1, 10, "Defaulted", 5.0), (2, 10, "Defaulted", None), (3, 11, "Active", 9.0),
        (4, None, "Defaulted", 7.0), (5, 12, "Defaulted", None), (6, 99, "Defaulted", 1.0),
    ], LOANS)
    customers = spark.createDataFrame([(10, 700), (11, 500), (12, None)], "customer_id long, cibil_score long")
    listed = r.customer_priority(r.borrowers(loans, customers).checkpoint())
    assert [tuple(x) for x in listed.collect()] == [(10, 2, 5.0, 700, 14.00005), (12, 1, None, None, None)]
    plan = listed._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
