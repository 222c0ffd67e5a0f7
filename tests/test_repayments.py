import datetime as dt
import re

import pytest

from loanlens.plans import query_sql
from loanlens.plans.repayments import ledger
from loanlens.plans.repayments import reports as r
from tests.conftest import sf_dir
from tests.oracle import compare

CASES = [
    ("arrears_ageing", r.arrears_ageing_job, False),
    ("delinquency_roll_rates", r.delinquency_roll_rates_job, True),
    ("loss_given_default", r.loss_given_default_job, True),
    ("repayment_behaviour_trends", r.repayment_behaviour_trends_job, True),
    ("instalment_ledger", ledger.instalment_ledger_job, False),
    ("loan_loss_provision", ledger.loan_loss_provision_job, True),
]
LOANS = "loan_id long, customer_id long, loan_type string, tenure_months long, monthly_emi double, disbursement_date string, loan_status string, default_date string"
PAYMENTS = "payment_id long, loan_id long, payment_date date, amount_paid double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, ordered):
    folder = sf_dir(scale)
    ok, why = compare(job(spark, folder), query_sql(name), folder, ordered)
    assert ok, why


@pytest.fixture(scope="module")
def book(spark):
    loans = [
        (1, 10, "Home", 12, 100.10, "2024-01-31", "Active", None),  # due on Feb 29, Mar 31, ...
        (2, 20, "Home", 2, 50.0, "2024-01-10", "Defaulted", "2024-03-20"),
        (3, 30, "Auto", 2, 50.0, "2024-05-10", "Closed", None),
        (4, 40, "Auto", 2, 50.0, "2024-09-01", "Active", None),
    ]
    day = dt.date.fromisoformat
    payments = [
        (1, 1, day("2024-02-29"), 100.10),
        (2, 1, day("2024-03-30"), 100.09),  # a paisa short
        (3, 2, day("2024-02-10"), 50.0),
        (4, 2, day("2024-02-12"), -50.0),
        (5, 2, day("2024-05-01"), 30.0),
        (6, 3, day("2024-05-20"), 100.0),
        (7, 99, day("2024-05-20"), 7.0),
    ]
    return spark.createDataFrame(loans, LOANS), spark.createDataFrame(payments, PAYMENTS)


def test_arrears_by_hand(book):
    rows = {x.loan_id: tuple(x)[2:] for x in r.arrears_ageing(*book, dt.date(2024, 4, 30)).collect()}
    assert rows == {1: (300.3, 200.19, 100.11, 30, "1-30"), 2: (100.0, 0.0, 100.0, 80, "61-90")}


def test_loss_by_hand(book):
    assert [tuple(x) for x in r.loss_given_default(*book).collect()] == [("Home", 1, 100.0, 30.0, 70.0, 70.0)]


def test_behaviour_by_hand(book):
    rows = {x.month: tuple(x)[1:] for x in r.repayment_behaviour_trends(*book, dt.date(2024, 5, 31)).collect()}
    assert rows["2024-02"] == (2, 150.1, 100.1, 2, 1, 100.0)
    assert rows["2024-05"] == (1, 100.1, 130.0, 0, 0, 0.0)


def test_a_returned_payment_unsettles_its_instalment(book):
    def settled(as_of):
        rows = ledger.instalment_ledger(*book, as_of).where("loan_id = 2").orderBy("instalment").collect()
        return [(x.amount_settled, x.settled_date, x.days_late) for x in rows]

    assert settled(dt.date(2024, 2, 11)) == [(50.0, dt.date(2024, 2, 10), 0), (0.0, None, None)]
    assert settled(dt.date(2024, 5, 31)) == [(30.0, None, None), (0.0, None, None)]


def test_overpayments_are_listed(book):
    loans, payments = book
    more = payments.withColumn("amount_paid", payments.amount_paid * 2)
    assert [tuple(x) for x in ledger.overpayments(loans, more).collect()] == [(3, 30, 100.0)]


def test_payments_of_unknown_loans_are_listed(book):
    assert [x.payment_id for x in r.unmatched_payments(*book).collect()] == [7]


def test_no_loans_and_no_payments(book):
    loans, payments = (df.limit(0) for df in book)
    for report in (r.arrears_ageing, r.delinquency_roll_rates, r.loss_given_default, r.repayment_behaviour_trends):
        assert report(loans, payments).collect() == []


def test_instalments_are_never_shuffled(book):
    plan = ledger.instalment_ledger(*book)._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"hashpartitioning\(loan_id#\d+L?, instalment", plan)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up rows: a copied loan, one without a readable date, one without a tenure, one without an id."""
    loans = [
        (1, 10, "Home", 2, 50.0, "2024-01-10", "Active", None),
        (1, 10, "Home", 2, 50.0, "2024-01-10", "Active", None),
        (2, 20, "Home", 3, 10.0, "soon", "Active", None),
        (3, 30, "Auto", None, 10.0, "2024-01-10", "Active", None),
        (None, 40, "Auto", 1, 20.0, "2024-02-10", "Active", None),
    ]
    day = dt.date.fromisoformat
    payments = [
        (1, 1, day("2024-01-05"), 50.0),  # before the loan was disbursed
        (2, 2, day("2024-02-01"), 30.0),
        (3, None, day("2024-02-15"), 20.0),
        (4, 99, day("2024-02-15"), 7.0),
        (5, 1, None, 7.0),
    ]
    return spark.createDataFrame(loans, LOANS), spark.createDataFrame(payments, PAYMENTS)


def test_behaviour_over_odd_rows(odd_rows):
    assert [tuple(x) for x in r.repayment_behaviour_trends(*odd_rows, dt.date(2024, 5, 31)).collect()] == [
        (None, 1, 10.0, 0.0, 0, 1, 0.0),
        ("2024-01", 0, 0.0, 50.0, 0, 0, None),
        ("2024-02", 1, 50.0, 50.0, 1, 1, 100.0),
        ("2024-03", 2, 70.0, 0.0, 1, 1, 50.0),
    ]


def test_roll_rates_over_odd_rows(odd_rows):
    assert [tuple(x) for x in r.delinquency_roll_rates(*odd_rows, dt.date(2024, 5, 31)).collect()] == [
        ("2024-02", "Current", "Current", 1, 100.0),
        ("2024-02", "Paid off", "Paid off", 1, 100.0),
        ("2024-03", "Current", "1-30", 1, 100.0),
        ("2024-03", "Paid off", "Paid off", 2, 100.0),
        ("2024-04", "1-30", "31-60", 1, 100.0),
        ("2024-04", "Paid off", "Paid off", 2, 100.0),
        ("2024-05", "31-60", "61-90", 1, 100.0),
        ("2024-05", "Paid off", "Paid off", 2, 100.0),
    ]


@pytest.mark.parametrize("report", [r.repayment_behaviour_trends, r.delinquency_roll_rates], ids=lambda f: f.__name__)
def test_loans_are_spread_over_months_after_the_last_shuffle_by_loan(book, report):
    plan = report(*book)._jdf.queryExecution().executedPlan().toString()
    # The plan's last step comes first.
    assert 0 < plan.index("Generate explode") < plan.index("hashpartitioning(loan_id")
