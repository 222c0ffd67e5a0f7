"""Every SQL definition kept beside a query is compared with that query by a test."""

from loanlens.plans import query_sql_names
from tests import (
    test_basics,
    test_generation,
    test_monitoring,
    test_portfolio,
    test_quality,
    test_repayments,
    test_risk_time,
    test_studies,
    test_trends,
    test_tutorial,
)

MODULES = (test_basics, test_generation, test_monitoring, test_portfolio, test_quality, test_repayments, test_risk_time, test_studies,
           test_trends, test_tutorial)


def _compared_names():
    names = set()
    for module in MODULES:
        for case in module.CASES:
            first = case[0]
            names.add(first if isinstance(first, str) else first.__name__)
    return names


def test_every_sql_definition_is_compared():
    assert set(query_sql_names()) - _compared_names() == set()
