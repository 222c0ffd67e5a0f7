"""Reports that are learned from the book, against direct solutions in numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.plans.monitoring import drivers, segments
from loanlens.sources.book import Book
from tests.conftest import sf_dir


def test_adjusted_rates_equal_a_newton_solution(spark):
    b = Book(spark, sf_dir("sf0.001"))
    loans = b.loans("customer_id", "institution_id", "disbursement_date", "loan_purpose", "loan_status")
    cells = drivers.combinations(loans, b.customers("city_id", "income_bracket", "campaign_flag"), b.raw("dim_city"), b.raw("institutions")).collect()
    columns = list(drivers.DRIVERS.items())
    values = [(d, v) for d, c in columns for v in sorted({r[c] for r in cells}, key=str)]
    x = np.array([[1.0] + [float(r[dict(columns)[d]] == v) for d, v in values] for r in cells])
    n, hit = (np.array([r[c] for r in cells], float) for c in "nd")
    penalty, w = np.diag([0.0] + [1.0] * len(values)), np.zeros(len(values) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + penalty, x.T @ (hit - n * p) - penalty @ w)
    got = {(r.driver, r.driver_value): r for r in drivers.adjusted_default_drivers_job(spark, sf_dir("sf0.001")).collect()}
    assert set(got) == set(values)
    for d, v in values:
        own = [i + 1 for i, (other, _) in enumerate(values) if other == d]
        supposed = x.copy()
        supposed[:, own] = 0
        supposed[:, 1 + values.index((d, v))] = 1
        mean = 100 * (n / (1 + np.exp(-supposed @ w))).sum() / n.sum()
        assert got[d, v].adjusted_rate_pct == pytest.approx(mean, abs=1e-3)
        has = x[:, 1 + values.index((d, v))] == 1
        assert (got[d, v].total_loans, got[d, v].default_rate_pct) == (n[has].sum(), pytest.approx(100 * hit[has].sum() / n[has].sum()))


def test_adjusted_rates_without_any_default(spark):
    cells = spark.createDataFrame([("a", "Low", "Law", None, "Monday", "Books", 5, 0)], ", ".join(f"{c} string" for c in drivers.DRIVERS.values()) + ", n long, d long")
    assert {r.adjusted_rate_pct for r in drivers.adjusted_default_drivers(cells).collect()} == {0.0}


def test_segments_are_close_to_the_best_split(spark):
    folder = sf_dir("sf0.001")
    found = {r.customer_id: r.segment for r in segments.customer_segments(spark, folder).collect()}
    b = Book(spark, folder)
    rows = segments.borrowers(b.customers("age", "annual_income", "cibil_score"), b.loans("customer_id", "loan_status")).collect()
    assert set(found) == {r.customer_id for r in rows} and set(found.values()) == {1, 2, 3, 4, 5}
    x = np.array([[r.age, r.annual_income, r.cibil_score, math.log(1 + r.loans)] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    own = np.array([found[r.customer_id] for r in rows])
    cost = sum(((x[own == k] - x[own == k].mean(axis=0)) ** 2).sum() for k in range(1, 6))
    draw, best = np.random.default_rng(1), math.inf
    for _ in range(60):
        centres = x[draw.choice(len(x), 5, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(5)])
        best = min(best, ((x - centres[near]) ** 2).sum())
    assert cost <= 1.05 * best
    income = [np.mean([r.annual_income for r in rows if found[r.customer_id] == k]) for k in range(1, 6)]
    assert income == sorted(income)
    report = spark.table("customer_segments.segment_report")
    assert report.agg(F.sum("borrowers")).first()[0] == len(rows)
