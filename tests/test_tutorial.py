import pytest
from loanlens.plans.tutorial import reports as t
from loanlens.sources.tables import read_table
from tests.conftest import sf_dir

CASES = [
    ("status_summary", t.status_summary_job, True),
    ("avg_loan_by_status", t.avg_loan_by_status_job, True),
    ("largest_defaults", t.largest_defaults_job, True),
    ("defaulted_loans_with_names", t.defaulted_loans_with_names_job, True),
    ("loans_by_employment", t.loans_by_employment_job, True),
    ("customers_above_average", t.customers_above_average_job, True),
    ("defaulters_above_average", t.defaulters_above_average_job, True),
    ("customer_ranking", t.customer_ranking_job, True),
    ("top_customers_by_employment", t.top_customers_by_employment_job, True),
    ("customer_amount_ranks", t.customer_amount_ranks_job, False),
    ("customer_amount_quartiles", t.customer_amount_quartiles_job, False),
    ("customers_over_threshold", t.customers_over_threshold_job, False),
    ("first_last_loan", t.first_last_loan_job, False),
    ("top_defaulters_by_state", t.top_defaulters_by_state_job, True),
    ("top_customers_by_state", t.top_customers_by_state_job, True),
    ("top_loans_by_segment", t.top_loans_by_segment_job, True),
    ("cumulative_defaults", t.cumulative_defaults_job, True),
    ("cumulative_loan_count", t.cumulative_loan_count_job, True),
    ("disbursement_mom_change", t.disbursement_mom_change_job, True),
    ("mom_change_zero_filled", t.mom_change_zero_filled_job, True),
    ("disbursement_mom_pct", t.disbursement_mom_pct_job, True),
    ("disbursement_lag_two", t.disbursement_lag_two_job, True),
    ("next_month_disbursements", t.next_month_disbursements_job, True),
    ("remaining_loan_total", t.remaining_loan_total_job, True),
    ("monthly_scorecard", t.monthly_scorecard_job, True),
    ("months_above_average", t.months_above_average_job, True),
    ("worst_default_months", t.worst_default_months_job, True),
    ("fastest_growth_months", t.fastest_growth_months_job, True),
    ("daily_cumulative_total", t.daily_cumulative_total_job, True),
    ("best_worst_months", t.best_worst_months_job, False),
    ("threshold_crossing", t.threshold_crossing_job, True),
    ("year_to_date", t.year_to_date_job, True),
    ("default_rate_by_channel", t.default_rate_by_channel_job, False),
]


@pytest.mark.parametrize("job,cols,status", [
    (t.loan_sample, ["loan_id", "customer_id", "loan_amount", "loan_status", "disbursement_date"], None),
    (t.defaulted_loan_sample, ["loan_id", "customer_id", "loan_amount", "loan_status", "default_date"], "Defaulted"),
])
def test_samples_hold_stored_rows(spark, job, cols, status):
    folder = sf_dir("sf0.01")
    got = job(spark, folder)
    assert got.columns == cols
    rows = got.collect()
    assert len(rows) == 10
    assert len({r.loan_id for r in rows}) == 10
    stored = read_table(spark, folder, "tutorial_loans").select(*cols)
    assert got.subtract(stored).count() == 0
    if status:
        assert all(r.loan_status == status for r in rows)


def test_year_to_date_target(spark):
    folder = sf_dir("sf0.01")
    rows = t.year_to_date(read_table(spark, folder, "tutorial_loans"), target=10**9).collect()
    for r in rows:
        expected = (2 * r.ytd_amount * 100 * 100 + 10**9) // (2 * 10**9) / 100
        assert r.target_pct == expected
    years = {}
    for r in sorted(rows, key=lambda r: r.disbursement_month):
        years[r.year] = years.get(r.year, 0) + r.monthly_amount
        assert r.ytd_amount == years[r.year]
