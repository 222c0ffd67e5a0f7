"""Hand-computed edge cases of the reports, on tiny books written per test.

The borrowers and loans here are made up for the tests.
"""

import pytest

from loanlens.plans.portfolio import reports as p
from loanlens.plans.risk import reports as r
from loanlens.plans.timeline import reports as t
from tests.book_builder import D, write_book


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    """Band edges, the income gap, one large default, a NULL employment type."""
    folder = str(tmp_path_factory.mktemp("edges"))
    loans = [dict(loan_amount=a) for a in (-1.0, 299999.99, 300000.0, 600000.0, 600000.01)]
    loans.append(dict(customer_id=2, loan_status="Defaulted", loan_amount=10_000_000.0, default_date=D(2023, 6, 1)))
    customers = [
        dict(cibil_score=999, age=17, annual_income=600000.5, employment_type=None),
        dict(cibil_score=600, age=61, annual_income=500000.0),
    ]
    return write_book(spark, folder, loans, customers)


def rows(df):
    return [tuple(x) for x in df.collect()]


def test_loan_size_band_edges(spark, edges):
    got = {x[0]: x[1] for x in rows(p.portfolio_risk_concentration(spark, edges))}
    # -1 and 299,999.99 are Small; 300,000 and 600,000 Medium; 600,000.01 and 1 crore Large.
    assert got == {"Small (<₹3L)": 2, "Medium (₹3L-₹6L)": 2, "Large (>₹6L)": 2}


def test_score_999_lands_in_the_top_band_and_borrowers_are_counted_once(spark, edges):
    assert rows(r.risk_by_credit_score(spark, edges)) == [("600-650", 1, 1, 100.0), ("750+", 1, 0, 0.0)]
    # As published, the borrower with five loans counts five times.
    assert rows(r.risk_by_credit_score_as_published(spark, edges))[1] == ("750+", 5, 0, 0.0)


def test_age_band_edges(spark, edges):
    assert [x[0] for x in rows(r.risk_by_age(spark, edges))] == ["18-24", "60+"]


def test_income_gap_and_crore_units(spark, edges):
    assert rows(r.risk_by_income(spark, edges)) == [("3L-6L", 1, 1, 100.0, 1.0), ("6L-12L", 5, 0, 0.0, 0.0)]
    # As published: 600,000.50 has no band, and one crore reads as 100.
    assert rows(r.risk_by_income_as_published(spark, edges)) == [("3L-6L", 1, 1, 100.0, 100.0), (None, 5, 0, 0.0, 0.0)]


def test_null_employment_is_its_own_group(spark, edges):
    got = rows(r.risk_by_employment_income(spark, edges))
    assert (None, "6L-12L", 5, 0, 0.0) in got


def test_monthly_loss_units(spark, edges):
    assert rows(t.time_cumulative_loss(spark, edges))[0][:3] == ("2023-06", 1.0, 1.0)
    assert rows(t.time_cumulative_loss_as_published(spark, edges))[0][:3] == ("2023-06", 10.0, 1.0)


def test_priority_score(spark, tmp_path):
    folder = write_book(
        spark, str(tmp_path),
        [dict(loan_status="Defaulted", loan_amount=a, default_date=D(2023, 6, 1)) for a in (200000.0, 300000.0)],
        [dict(cibil_score=600)],
    )
    # Two defaults (4), five lakh (5), score 600 below 700 (20).
    assert rows(r.risk_customer_priority(spark, folder)) == [(1, 2, 500000.0, 600, 29.0)]


def test_health_label_rounds_before_banding(spark, tmp_path):
    loans = [dict(loan_status="Defaulted" if i < 1249 else "Active", default_date=D(2023, 6, 1) if i < 1249 else None)
             for i in range(25000)]
    folder = write_book(spark, str(tmp_path), loans, [{}])
    dash = p.portfolio_executive_dashboard(spark, folder).collect()[0]
    # 4.996% rounds to 5.00, which is MODERATE RISK.
    assert (dash.default_rate_pct, dash.health_classification) == (5.0, "MODERATE RISK")


def test_minimum_defaults_per_institution(spark, tmp_path):
    loans = [dict(institution_id=1, loan_status="Defaulted", default_date=D(2023, 6, 1)) for _ in range(4)]
    loans += [dict(institution_id=2, loan_status="Defaulted", default_date=D(2023, 6, 1)) for _ in range(5)]
    folder = write_book(spark, str(tmp_path), loans, [{}], [dict(institution_name="Four"), dict(institution_name="Five")])
    assert [x[:2] for x in rows(t.time_institution_default_timing(spark, folder))] == [("Five", 5)]


def test_previous_month_is_the_previous_listed_month(spark, tmp_path):
    loans = [dict(loan_status="Defaulted", default_date=d) for d in (D(2023, 1, 10), D(2023, 1, 20), D(2023, 3, 5))]
    folder = write_book(spark, str(tmp_path), loans, [{}])
    got = rows(t.time_default_trend(spark, folder))
    assert [(x[0], x[1], x[3]) for x in got] == [("2023-01", 2, None), ("2023-03", 1, 2)]


def test_unmatched_rows(spark, tmp_path):
    # Loan 2 belongs to customer 9, who does not exist; customer 2 has no loan.
    folder = write_book(spark, str(tmp_path), [dict(customer_id=1), dict(customer_id=9)], [{}, {}])
    assert rows(p.portfolio_scale(spark, folder))[0][:2] == (2, 2)
    assert sum(x[1] for x in rows(r.risk_by_age(spark, folder))) == 1


def test_empty_loan_table(spark, tmp_path):
    folder = write_book(spark, str(tmp_path), [], [{}])
    assert p.portfolio_scale(spark, folder).count() == 1
    assert p.portfolio_executive_dashboard(spark, folder).count() == 1
    assert p.portfolio_status_distribution(spark, folder).count() == 0
    assert r.risk_by_credit_score(spark, folder).count() == 0
    assert t.time_default_trend(spark, folder).count() == 0


def test_vintage_curve_edges(spark, tmp_path):
    from loanlens.plans.trends import reports as tr

    loans = [
        dict(disbursement_date=D(2023, 1, 15)),
        # Defaulted two months on book.
        dict(disbursement_date=D(2023, 1, 20), loan_status="Defaulted", default_date=D(2023, 3, 2)),
        # Default dated before its own disbursement: counts from month 0.
        dict(disbursement_date=D(2023, 1, 25), loan_status="Defaulted", default_date=D(2022, 12, 30)),
        # Default without a date: not placed on the curve.
        dict(disbursement_date=D(2023, 1, 28), loan_status="Defaulted", default_date=None),
        dict(disbursement_date=D(2023, 4, 1)),
    ]
    folder = write_book(spark, str(tmp_path), loans, [{}])
    got = sorted(rows(tr.vintage_curves_job(spark, folder)))
    assert got == [
        ("2023-01", 0, 4, 1, 1, 25.0),
        ("2023-01", 1, 4, 0, 1, 25.0),
        ("2023-01", 2, 4, 1, 2, 50.0),
        ("2023-01", 3, 4, 0, 2, 50.0),
        ("2023-04", 0, 1, 0, 0, 0.0),
    ]
    empty = write_book(spark, str(tmp_path / "empty"), [], [{}])
    assert tr.vintage_curves_job(spark, empty).count() == 0


def test_restated_value_and_scorecard(spark, tmp_path):
    from loanlens.plans.trends import reports as tr

    loans = [
        # 10,000 dollars is 8,30,000 rupees.
        dict(program_type="International", loan_amount=10_000.0, loan_status="Defaulted", default_date=D(2023, 3, 1)),
        dict(loan_amount=-5_000.0),
        dict(loan_amount=1_000_000.0),
    ]
    folder = write_book(spark, str(tmp_path), loans, [{}], [dict(institution_name="Busy"), dict(institution_name="Idle")])
    assert rows(tr.portfolio_value_restated_job(spark, folder)) == [(3, 1, 1, 0.1, 0.18, 0.08)]
    card = rows(tr.institution_scorecard_job(spark, folder))
    # 1 default in 3 loans (33.33%), 45 days after disbursement; the idle institution has no rate.
    assert card[0][:2] == (1, "Busy") and card[0][4:] == (3, 1, 33.33, 45.0, 0.0, "CRITICAL")
    assert card[1][:2] == (2, "Idle") and card[1][4:] == (0, 0, None, None, 0.0, None)
    empty = write_book(spark, str(tmp_path / "empty"), [], [{}])
    assert rows(tr.portfolio_value_restated_job(spark, empty)) == [(0, 0, 0, None, None, None)]


def test_first_loan_ties_go_to_the_lower_id(spark, tmp_path):
    from loanlens.plans.trends import reports as tr

    # Borrower 1: two loans on the same day (loan 1 is first, loan 2 defaults); borrower 2: one loan.
    loans = [dict(customer_id=1, disbursement_date=D(2023, 5, 1)),
             dict(customer_id=1, disbursement_date=D(2023, 5, 1), loan_status="Defaulted", default_date=D(2023, 9, 1)),
             dict(customer_id=2, disbursement_date=D(2023, 6, 1))]
    folder = write_book(spark, str(tmp_path), loans, [{}, {}])
    assert rows(tr.repeat_borrower_defaults_job(spark, folder)) == [
        ("first loan", 2, 0, 0.0), ("repeat loan", 1, 1, 100.0)
    ]


def test_concentration_index_extremes(spark, tmp_path):
    from loanlens.plans.trends import reports as tr

    cities = [dict(city_id=1, city_name="Apur", state_id=1, tier_classification="Tier1"),
              dict(city_id=2, city_name="Bpur", state_id=2, tier_classification="Tier1")]
    states = [dict(state_id=1, state_name="Astate", region="North"), dict(state_id=2, state_name="Bstate", region="South")]
    even = write_book(spark, str(tmp_path / "even"), [dict(customer_id=1), dict(customer_id=2)],
                      [dict(city_id=1), dict(city_id=2)], cities=cities, states=states)
    got = rows(tr.state_exposure_concentration_job(spark, even))
    assert [(x[0], x[5], x[6]) for x in got] == [("Astate", 50.0, 5000.0), ("Bstate", 50.0, 5000.0)]
    one = write_book(spark, str(tmp_path / "one"), [dict(customer_id=1)], [dict(city_id=1)], cities=cities, states=states)
    assert [(x[0], x[5], x[6]) for x in rows(tr.state_exposure_concentration_job(spark, one))] == [("Astate", 100.0, 10000.0)]


def test_debt_to_income_band_edges(spark, tmp_path):
    from loanlens.plans.trends import reports as tr

    # Incomes of 1 lakh; totals just under and exactly at each multiple; one borrower without income.
    customers = [dict(annual_income=100000.0)] * 5 + [dict(annual_income=0.0)]
    loans = [dict(customer_id=1, loan_amount=99999.99), dict(customer_id=2, loan_amount=100000.0),
             dict(customer_id=3, loan_amount=200000.0), dict(customer_id=4, loan_amount=150000.0),
             dict(customer_id=4, loan_amount=149999.99, loan_status="Defaulted", default_date=D(2023, 6, 1)),
             dict(customer_id=5, loan_amount=300000.0), dict(customer_id=6, loan_amount=1000.0)]
    folder = write_book(spark, str(tmp_path), loans, customers)
    assert rows(tr.debt_to_income_risk_job(spark, folder)) == [
        ("<1x", 1, 1, 0, 0.0), ("1x-2x", 1, 1, 0, 0.0), ("2x-3x", 2, 3, 1, 33.33), ("3x+", 1, 1, 0, 0.0),
        ("no income", 1, 1, 0, 0.0),
    ]
