"""Every report and job of the library plans without non-scaling shapes."""

import inspect

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.plans.basics import queries as basics
from loanlens.plans.portfolio import reports as portfolio
from loanlens.plans.quality import checks as quality
from loanlens.plans.risk import reports as risk
from loanlens.plans.setup import jobs as setup
from loanlens.plans.timeline import reports as timeline
from loanlens.plans.trends import reports as trends
from loanlens.plans.tutorial import reports as tutorial
from tests.conftest import sf_dir
from tests.plan_shape import plan_problems

# Jobs that write tables run eagerly; their reports are checked on their own.
WRITERS = {"investigation_setup", "tutorial_setup", "gen_dimensions", "inject_value_faults", "inject_date_faults",
           "inject_nulls"}


def _jobs():
    out = []
    for module in (basics, portfolio, quality, risk, setup, timeline, trends, tutorial):
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and name not in WRITERS:
                out.append((f"{module.__name__.rsplit('.', 2)[-2]}.{name}", fn))
    return out


JOBS = _jobs()


def test_jobs_are_found():
    assert len(JOBS) > 100


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, name, job):
    assert plan_problems(job(spark, sf_dir("sf0.01"))) == []


@pytest.mark.parametrize("job", [
    portfolio.portfolio_data_check, risk.risk_data_check, timeline.time_data_check, trends.risk_dashboard_cube_job,
], ids=lambda job: job.__name__)
def test_loans_are_not_repeated_for_distinct_counts(spark, job):
    assert "Expand" not in job(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()


def test_the_checker_flags_a_window_over_a_scan(spark):
    loans = spark.read.parquet(sf_dir("sf0.01") + "/loans.parquet")
    bad = loans.withColumn("r", F.row_number().over(Window.orderBy("loan_id")))
    assert plan_problems(bad) == ["unpartitioned window over a scan"]
