import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loanlens.plans import query_sql
from loanlens.plans.monitoring import default_model, drift, intake
from loanlens.sources.tables import SCHEMAS
from tests.conftest import sf_dir
from tests.oracle import compare

CASES = [
    ("population_stability", drift.population_stability_job, True),
    ("loan_intake_stream", intake.loan_intake_stream, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, ordered):
    folder = sf_dir(scale)
    ok, why = compare(job(spark, folder), query_sql(name), folder, ordered)
    assert ok, why


def _loans(spark, rows):
    day = dt.date.fromisoformat
    return spark.createDataFrame([(c, a, day(d)) for c, a, d in rows], "customer_id long, loan_amount double, disbursement_date date")


def _customers(spark):
    return spark.createDataFrame([(1, 700, 30, 5e5), (2, None, 30, 5e5)], "customer_id long, cibil_score long, age long, annual_income double")


def test_stability_by_hand(spark):
    loans = _loans(spark, [(1, 1e5, "2022-03-01"), (2, 1e5, "2022-12-31"), (1, 1e5, "2023-01-01"), (3, 1e5, "2023-01-01"), (2, 1e5, "2024-07-16")])
    found = {(r.feature, r.quarter): (r.loans, r.stability_index) for r in drift.population_stability(loans, _customers(spark)).collect()}
    moved = 0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert found.pop(("cibil_score", "2023-Q1")) == (1, pytest.approx(moved))
    assert found == {(f, "2023-Q1"): (1, 0.0) for f in ("age", "annual_income", "loan_amount")}


def test_stability_without_a_baseline(spark):
    found = drift.population_stability(_loans(spark, [(1, 1e5, "2023-05-01")]), _customers(spark)).collect()
    assert len(found) == 4 and all(r.quarter == "2023-Q2" and r.stability_index is None for r in found)


def _delivery(spark, folder, rows):
    """Adds a file of made-up loans (id, amount, application, disbursement, status) to a table."""
    day = dt.date.fromisoformat
    full = [(i, 1, 1, a, 9.0, day(d), day(p), dt.date(2024, 1, 1), s, None, "Tuition", "Domestic") for i, a, p, d, s in rows]
    spark.createDataFrame(full, SCHEMAS["loans"]).coalesce(1).write.mode("append").parquet(f"{folder}/loans.parquet")


def test_intake_goes_on_after_a_stop(spark, tmp_path):
    folder, home = str(tmp_path / "book"), str(tmp_path / "intake")
    first = (1, 100.1, "2023-01-01", "2023-01-09", "Defaulted")
    _delivery(spark, folder, [first, (2, -5.0, "2024-02-03", "2024-02-02", "Active")])
    intake.loan_intake_stream(spark, folder, home)
    _delivery(spark, folder, [first, (3, 0.2, "2023-01-01", "2023-01-31", "Active")])
    for _ in range(2):  # nothing new has arrived the second time
        found = [tuple(r) for r in intake.loan_intake_stream(spark, folder, home).collect()]
        assert found == [("2023-01", 2, 0, 100.3, 1, 50.0), ("2024-02", 0, 1, 0.0, 0, None)]
    faulty = spark.table(f"{intake.INTAKE_SCHEMA}.{intake.QUARANTINE}").select("loan_id", "broken_rules").collect()
    assert [tuple(r) for r in faulty] == [(2, ["negative_amount", "matures_before_disbursement", "not_applied_before_disbursement"])]


def test_intake_without_faulty_loans(spark, tmp_path):
    folder = str(tmp_path / "book")
    _delivery(spark, folder, [(1, 1.0, "2023-01-01", "2023-01-09", "Active")])
    assert [tuple(r) for r in intake.loan_intake_stream(spark, folder).collect()] == [("2023-01", 1, 0, 1.0, 0, 0.0)]


def test_default_risk_ranks_newer_loans(spark, sf001):
    scored = default_model.default_risk_model(spark, sf001)
    report = spark.table(f"{default_model.MODEL_SCHEMA}.model_report").first()
    assert scored.count() == report.scored_loans == scored.where("default_probability between 0 and 1").count()
    assert report.area_under_roc > 0.6
    assert abs(report.mean_probability - report.default_rate) < 0.03
    assert PipelineModel.load(report.model_path).stages


def _example(spark, rows):
    names = list(default_model.inputs())
    return spark.createDataFrame([(i, float(y), *[v] * len(names)) for i, y, v in rows], ["loan_id", "label", *names])


def test_default_risk_of_unseen_and_constant_inputs(spark):
    past = _example(spark, [(k, k % 4 == 0, "missing" if k % 2 else "a") for k in range(40)])
    new = _example(spark, [(1, 0, "a"), (2, 0, "missing"), (3, 0, "never seen")])
    a, missing, unseen = (r.default_probability for r in default_model.score(default_model.train(past), new).orderBy("loan_id").collect())
    assert missing < unseen < 1 and missing < a
    safe = default_model.train(past.withColumn("label", past.label * 0))
    assert [r.default_probability for r in default_model.score(safe, new).collect()] == [0, 0, 0]


def test_training_encodes_each_loan_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(label):
        read.add(1)
        return label

    past = _example(spark, [(k, k % 4 == 0, "missing" if k % 2 else "a") for k in range(40)])
    default_model.train(past.withColumn("label", F.udf(counted, "double")("label")))
    assert read.value == 40
