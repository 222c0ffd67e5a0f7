import pytest

from loanlens.plans import query_sql
from loanlens.plans.quality import checks as q
from tests.conftest import sf_dir
from tests.oracle import compare

CASES = [
    ("dq_row_counts", q.dq_row_counts, False),
    ("dq_table_readiness", q.dq_table_readiness, False),
    ("dq_result_contract", q.dq_result_contract, False),
    ("dq_monotonic", q.dq_monotonic, False),
    ("dq_first_period_null", q.dq_first_period_null, False),
    ("loan_book_audit", q.loan_book_audit_job, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, ordered):
    folder = sf_dir(scale)
    ok, why = compare(job(spark, folder), query_sql(name), folder, ordered)
    assert ok, why


def test_missing_table_is_a_fail_row(spark, tmp_path):
    got = q.table_readiness(spark, str(tmp_path), [("loans", 5)]).collect()
    assert [(r.table_name, r.row_count, r.status) for r in got] == [("loans", 0, "FAIL")]


def test_exact_readiness_warns_on_any_difference(spark):
    got = q.table_readiness(spark, sf_dir("sf0.01"), [("dim_state", 18), ("dim_city", 44)], exact=True).collect()
    assert {r.table_name: r.status for r in got} == {"dim_state": "PASS", "dim_city": "WARN"}


def test_monotonic_finds_falls_across_partitions(spark):
    rows = [(i, v) for i, v in enumerate([1, 2, 2, 5, 3, 7, 8, 1, 9, 10] * 50)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    got = q.monotonic(df, "k", "v").collect()[0]
    expected = sum(1 for (a, b) in zip(rows, rows[1:]) if b[1] < a[1])
    assert (got.rows_checked, got.decreases, got.passed) == (500, expected, False)


def test_monotonic_on_empty_result(spark):
    df = spark.createDataFrame([], "k int, v int")
    got = q.monotonic(df, "k", "v").collect()[0]
    assert (got.rows_checked, got.decreases, got.passed) == (0, 0, True)


def test_first_period_null_on_empty_result(spark):
    df = spark.createDataFrame([], "m string, p long")
    got = q.first_period_null(df, "m", "p").collect()[0]
    assert got.earliest_period is None and got.passed is False


def test_result_contract_range(spark):
    df = spark.range(12).withColumnRenamed("id", "x")
    got = q.result_contract(df, ["x"], (8, 15)).collect()[0]
    assert got.passed and got.rows_ok and got.columns_match
    got = q.result_contract(df, ["X"], 12).collect()[0]
    assert not got.columns_match and not got.passed
