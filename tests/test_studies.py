import pytest
from loanlens.plans.studies import jobs
from loanlens.sources import catalog
from tests.conftest import sf_dir

CASES = [
    ("portfolio_health_report", jobs.portfolio_health_report, False),
    ("customer_risk_report", jobs.customer_risk_report, True),
    ("time_analysis_report", jobs.time_analysis_report, True),
    ("loan_book_load", jobs.loan_book_load, False),
]


def test_studies_write_every_report(spark):
    folder = sf_dir("sf0.01")
    jobs.portfolio_health_report(spark, folder, schema="study_check")
    jobs.customer_risk_report(spark, folder, schema="study_check")
    jobs.time_analysis_report(spark, folder, schema="study_check")
    names = {t.name for t in spark.catalog.listTables("study_check")}
    for prefix, n in [("portfolio_", 6), ("risk_", 6), ("time_", 6)]:
        assert len([x for x in names if x.startswith(prefix)]) == n
    # Written results equal the reports computed straight from the folder.
    from loanlens.plans.timeline import reports as t

    direct = t.time_default_trend(spark, folder)
    stored = spark.table(catalog.qualified("study_check", "time_default_trend"))
    assert direct.exceptAll(stored).count() == 0 and stored.exceptAll(direct).count() == 0


def test_load_job_is_rerunnable(spark):
    folder = sf_dir("odd")
    first = sorted(jobs.loan_book_load(spark, folder, schema="clean_check").collect())
    second = sorted(jobs.loan_book_load(spark, folder, schema="clean_check").collect())
    assert first == second
    loans = spark.table("clean_check.loans")
    assert loans.count() == loans.select("loan_id").distinct().count()
    assert dict(loans.dtypes)["loan_amount"] == "double"


def test_course_checks(spark):
    rows = {r.check_name: r for r in jobs.tutorial_course_checks(spark, sf_dir("sf0.01")).collect()}
    assert list(rows) == [c[0] for c in jobs.COURSE_CHECKS]
    assert all(r.columns_ok and r.passed for r in rows.values())
    assert rows["Q2"].row_count == 4 and rows["Q2"].range_ok
    assert rows["Q6"].row_count == 15 and rows["E2"].row_count == 12


def test_reports_over_the_clean_catalog_book_match_the_folder(spark):
    from pyspark.sql import functions as F

    from loanlens.plans.risk import reports as risk
    from loanlens.plans.trends import reports as trends
    from loanlens.sources.book import Book, CatalogBook

    folder = sf_dir("odd")
    jobs.loan_book_load(spark, folder, schema="clean_book_check")
    clean, raw = CatalogBook(spark, "clean_book_check"), Book(spark, folder)
    for b in (clean, raw):
        assert b.loans().columns == raw.raw("loans").columns
    got = risk.by_credit_score(risk.borrowers(clean.loans("customer_id", "loan_status", "loan_amount"), clean.customers("cibil_score")))
    want = risk.risk_by_credit_score(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    got = trends.state_exposure_concentration(
        clean.loans("customer_id", "loan_status", "loan_amount"), clean.customers("city_id"),
        clean.raw("dim_city"), clean.raw("dim_state"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, trends.state_exposure_concentration_job(spark, folder).collect()))
    # No copy-collapsing aggregate over the clean loans.
    plan = clean.loans("loan_status").groupBy("loan_status").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") == 2
    assert clean.loans().where(F.col("loan_id").isNull()).count() == 0
