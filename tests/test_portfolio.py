import pytest

from loanlens.plans import query_sql
from loanlens.plans.portfolio import currency
from loanlens.plans.portfolio import reports as p
from tests.conftest import sf_dir
from tests.oracle import compare

CASES = [
    ("portfolio_data_check", p.portfolio_data_check, False),
    ("portfolio_status_distribution", p.portfolio_status_distribution, True),
    ("portfolio_scale", p.portfolio_scale, False),
    ("portfolio_risk_concentration", p.portfolio_risk_concentration, True),
    ("portfolio_value_by_status", p.portfolio_value_by_status, True),
    ("portfolio_executive_dashboard", p.portfolio_executive_dashboard, False),
    ("exchange_gain_loss", currency.exchange_gain_loss_job, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, ordered):
    folder = sf_dir(scale)
    ok, why = compare(job(spark, folder), query_sql(name), folder, ordered)
    assert ok, why
