import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from loanlens.operators.layout import dealt_by
from loanlens.plans import query_sql
from loanlens.plans.trends import reports as t
from tests.conftest import sf_dir
from tests.oracle import compare

CASES = [
    ("customer_full_ranking", t.customer_full_ranking, False),
    ("top_decile_customers", t.top_decile_customers, False),
    ("segment_drilldown", t.segment_drilldown_job, False),
    ("rolling_average", t.rolling_average_job, True),
    ("declining_months", t.declining_months_job, True),
    ("quarter_over_quarter", t.quarter_over_quarter_job, True),
    ("year_over_year", t.year_over_year_job, True),
    ("seasonal_index", t.seasonal_index_job, True),
    ("trend_forecast", t.trend_forecast_job, True),
    ("segment_trend_forecast", t.segment_trend_forecast_job, False),
    ("risk_dashboard_cube", t.risk_dashboard_cube_job, False),
    ("default_rate_by_driver", t.default_rate_by_driver_job, True),
    ("cumulative_customers", t.cumulative_customers_job, True),
    ("dq_currency_normalise", t.dq_currency_normalise, False),
    ("vintage_curves", t.vintage_curves_job, False),
    ("campaign_cohort_impact", t.campaign_cohort_impact_job, True),
    ("portfolio_value_restated", t.portfolio_value_restated_job, False),
    ("institution_scorecard", t.institution_scorecard_job, True),
    ("repeat_borrower_defaults", t.repeat_borrower_defaults_job, True),
    ("state_exposure_concentration", t.state_exposure_concentration_job, True),
    ("debt_to_income_risk", t.debt_to_income_risk_job, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, ordered):
    folder = sf_dir(scale)
    ok, why = compare(job(spark, folder), query_sql(name), folder, ordered)
    assert ok, why


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_decile_keeps_rank_band(spark, scale):
    folder = sf_dir(scale)
    got = t.top_decile_customers_approx(spark, folder)
    rows = got.collect()
    cut = rows[0].cut_value
    assert all(r.cut_value == cut for r in rows)
    totals = t.borrower_totals(t.Book(spark, folder).loans("customer_id", "loan_amount")).select(
        F.col("_total").cast("double").alias("v")
    )
    n = totals.count()
    at_or_below = totals.where(F.col("v") <= cut).count()
    assert abs(at_or_below / n - 0.9) <= 0.01
    assert totals.where(F.col("v") == cut).count() >= 1
    assert len(rows) == totals.where(F.col("v") >= cut).count()


def test_segment_forecasts_add_up_to_the_book(spark):
    loans = t.Book(spark, sf_dir("odd")).loans("disbursement_date", "loan_purpose")
    book = {r.forecast_month: r.forecast_loans for r in t.trend_forecast(loans).collect()}
    parts = t.segment_trend_forecast(loans).groupBy("forecast_month").agg(F.sum("forecast_loans").alias("n")).collect()
    assert {r.forecast_month: r.n for r in parts} == pytest.approx(book)


def test_segment_forecast_needs_two_months(spark):
    loans = spark.createDataFrame([("2024-01-05", "A"), ("2024-01-09", None)], "disbursement_date string, loan_purpose string")
    loans = loans.withColumn("disbursement_date", F.to_date("disbursement_date"))
    rows = t.segment_trend_forecast(loans, horizon=1).collect()
    assert {tuple(r) for r in rows} == {(s, "2024-02", 1, None, None, None) for s in ("A", None)}
    assert t.segment_trend_forecast(loans.limit(0)).collect() == []


def test_dashboard_moves_loans_once(spark):
    b = t.Book(spark, sf_dir("sf0.01"))
    loans = dealt_by(b.raw("loans"), "customer_id").distinct()
    cube = t.risk_dashboard_cube(loans, b.customers("city_id", "income_bracket"), b.raw("dim_city"), b.raw("dim_state"), b.raw("institutions"))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"hashpartitioning\(customer_id#\d+L?, cohort_month", plan)


def test_dashboard_counts_a_borrower_once_per_subtotal(spark):
    day = dt.date.fromisoformat
    loans = [(1, 7, 1, day("2024-01-05"), 10.0, "Active"), (2, 7, 2, day("2024-01-09"), 10.0, "Active"), (3, 7, 1, day("2024-02-01"), 10.0, "Defaulted"), (4, 8, 1, None, 10.0, "Active")]
    cube = t.risk_dashboard_cube(
        spark.createDataFrame(loans, "loan_id long, customer_id long, institution_id long, disbursement_date date, loan_amount double, loan_status string"),
        spark.createDataFrame([(7, 1, "Low"), (8, 1, "High")], "customer_id long, city_id long, income_bracket string"),
        spark.createDataFrame([(1, 1)], "city_id long, state_id long"),
        spark.createDataFrame([(1, "North")], "state_id long, region string"),
        spark.createDataFrame([(1, "Public"), (2, "Private")], "institution_id long, institution_type string"),
    )
    rows = {tuple(r)[:4]: (r.total_loans, r.total_borrowers) for r in cube.collect()}
    assert rows["All", "All", "All", "All"] == (4, 2)
    assert rows["2024-01", "North", "All", "Low"] == (2, 1)
    assert rows["All", "North", "Public", "All"] == (3, 2)
    assert rows[None, "All", "Public", "All"] == (1, 1)
