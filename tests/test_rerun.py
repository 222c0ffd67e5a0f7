"""Jobs that write tables run again in a new session that shares only the warehouse's files."""

import pytest
from pyspark.sql import functions as F

from loanlens.functions.columns import money, round_ratio
from loanlens.operators.ranking import tie_ranks
from loanlens.plans.quality.checks import table_readiness
from loanlens.plans.setup import jobs as setup
from loanlens.plans.studies import jobs as studies
from loanlens.plans.trends import reports as trends
from loanlens.sources import catalog
from tests.conftest import sf_dir

JOBS = [
    setup.gen_dimensions, setup.inject_value_faults, setup.inject_date_faults, setup.inject_nulls, setup.tutorial_setup,
    studies.loan_book_load, studies.portfolio_health_report, studies.customer_risk_report, studies.time_analysis_report,
]


def forget_everything(spark, schema):
    """What a new session knows: the files are there, the catalog is empty."""
    for t in spark.catalog.listTables(schema):
        if not t.isTemporary:
            spark.sql(f"DROP TABLE {schema}.{t.name}")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_second_run_over_the_same_files(spark, job):
    schema = f"again_{job.__name__}"
    first = sorted(map(str, job(spark, sf_dir("sf0.001"), schema=schema).collect()))
    forget_everything(spark, schema)
    assert sorted(map(str, job(spark, sf_dir("sf0.001"), schema=schema).collect())) == first
    # A third run replaces the entries of the second.
    assert sorted(map(str, job(spark, sf_dir("sf0.001"), schema=schema).collect())) == first


def test_tables_of_others_are_not_replaced(spark):
    catalog.ensure_schema(spark, "of_others")
    spark.range(3).write.mode("overwrite").saveAsTable("of_others.loans")
    with pytest.raises(ValueError, match="not written by loanlens"):
        catalog.save(spark.range(5).toDF("id"), "of_others", "loans")
    assert spark.table("of_others.loans").count() == 3


def test_damaged_table_is_a_fail_row(spark, tmp_path):
    (tmp_path / "loans.parquet").mkdir()
    # Made-up bytes that are no Parquet file.
    (tmp_path / "loans.parquet" / "part-0.parquet").write_bytes(b"not a table" * 9)
    rows = table_readiness(spark, str(tmp_path), [("loans", 1), ("customers", 1)]).collect()
    assert [(r.table_name, r.row_count, r.status) for r in rows] == [("loans", 0, "FAIL"), ("customers", 0, "FAIL")]


def test_shares_keep_their_paise(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 0.5)], "k string, v double").groupBy("k").agg(F.sum(money("v")).alias("v"))
    whole = F.lit("1.50").cast("decimal(28,2)")
    shares = {r.k: r.s for r in rows.select("k", round_ratio(F.col("v") * 100, whole, 2, numerator_places=2).alias("s")).collect()}
    assert shares == {"a": 66.67, "b": 33.33}


def test_ranks_keep_rows_without_group_or_value(spark):
    df = spark.createDataFrame([("x", 2), ("x", 1), (None, 5), (None, 5), ("x", None)], "g string, v int")
    got = sorted((str(r.g), str(r.v), r["rank"], r.dense_rank) for r in tie_ranks(df, "v", ["g"]).collect())
    assert got == [("None", "5", 1, 1), ("None", "5", 1, 1), ("x", "1", 2, 2), ("x", "2", 1, 1), ("x", "None", 3, 3)]


def test_concentration_of_a_very_large_book(spark):
    loans = spark.createDataFrame([(1, "Active", 1e14), (2, "Active", 3e14)], "customer_id long, loan_status string, loan_amount double")
    people = spark.createDataFrame([(1, 1), (2, 2)], "customer_id long, city_id long")
    cities = spark.createDataFrame([(1, 1), (2, 2)], "city_id long, state_id long")
    states = spark.createDataFrame([(1, "A"), (2, "B")], "state_id long, state_name string")
    rows = trends.state_exposure_concentration(loans, people, cities, states).collect()
    assert [(r.state_name, r.exposure_share_pct, r.hhi) for r in rows] == [("B", 75.0, 6250.0), ("A", 25.0, 6250.0)]
