"""End-to-end studies: run a family of reports on one snapshot and keep each result.

A study first freezes its inputs (distinct loans, distinct borrowers) with a
reliable checkpoint, so all of its reports read one snapshot even if the
source folder changes mid-run or an executor is lost.  It runs its data
check first, writes every report as a table named after it (replacing any
earlier table whole), and returns its headline table as read back.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.statistics import fetch_one
from loanlens.plans.portfolio import reports as portfolio
from loanlens.plans.quality import checks as quality
from loanlens.plans.risk import reports as risk
from loanlens.plans.timeline import reports as timeline
from loanlens.plans.tutorial import reports as tutorial
from loanlens.session import ensure_checkpoint_dir
from loanlens.sources import catalog
from loanlens.sources.book import Book
from loanlens.sources.tables import read_table

REPORT_SCHEMA = "loan_reports"
CLEAN_SCHEMA = "loan_book"


def _snapshot(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _write_all(spark: SparkSession, schema: str, results: list[tuple[str, DataFrame]]) -> None:
    catalog.ensure_schema(spark, schema, "Loan-book study results")
    for name, df in results:
        catalog.save(df, schema, name)


def portfolio_health_report(spark: SparkSession, folder: str, schema: str = REPORT_SCHEMA) -> DataFrame:
    """Investigation 1: the six portfolio-health reports; returns the dashboard row."""
    loans = _snapshot(Book(spark, folder).loans("customer_id", "loan_status", "loan_amount"))
    _write_all(
        spark,
        schema,
        [
            ("portfolio_data_check", portfolio.data_check(loans)),
            ("portfolio_status_distribution", portfolio.status_distribution(loans)),
            ("portfolio_scale", portfolio.scale(loans)),
            ("portfolio_risk_concentration", portfolio.risk_concentration(loans)),
            ("portfolio_value_by_status", portfolio.value_by_status(loans)),
            ("portfolio_executive_dashboard", portfolio.executive_dashboard(loans)),
        ],
    )
    return spark.table(catalog.qualified(schema, "portfolio_executive_dashboard"))


def customer_risk_report(spark: SparkSession, folder: str, schema: str = REPORT_SCHEMA) -> DataFrame:
    """Investigation 2: the six customer-risk reports; returns the collection priority list."""
    book = Book(spark, folder)
    loans = _snapshot(book.loans("customer_id", "loan_status", "loan_amount"))
    customers = _snapshot(book.customers("cibil_score", "age", "annual_income", "employment_type"))
    b = _snapshot(risk.borrowers(loans, customers))
    _write_all(
        spark,
        schema,
        [
            ("risk_data_check", risk.data_check(loans, distinct=True)),
            ("risk_by_credit_score", risk.by_credit_score(b)),
            ("risk_by_age", risk.by_age(b)),
            ("risk_by_income", risk.by_income(b)),
            ("risk_by_employment_income", risk.by_employment_income(b)),
            ("risk_customer_priority", risk.customer_priority(b)),
        ],
    )
    return spark.table(catalog.qualified(schema, "risk_customer_priority")).orderBy(
        F.desc("priority_score"), "customer_id"
    )


def time_analysis_report(spark: SparkSession, folder: str, schema: str = REPORT_SCHEMA) -> DataFrame:
    """Investigation 3: the six time-analysis reports; returns the cohort default table."""
    book = Book(spark, folder)
    loans = _snapshot(
        book.loans("institution_id", "loan_status", "loan_amount", "disbursement_date", "default_date")
    )
    institutions = _snapshot(book.raw("institutions"))
    _write_all(
        spark,
        schema,
        [
            ("time_data_check", timeline.data_check(loans)),
            ("time_default_trend", timeline.default_trend(loans)),
            ("time_institution_default_timing", timeline.institution_default_timing(loans, institutions)),
            ("time_cohort_defaults", timeline.cohort_defaults(loans)),
            ("time_cumulative_loss", timeline.cumulative_loss(loans)),
            ("time_repayment_trends", timeline.repayment_trends(loans)),
        ],
    )
    return spark.table(catalog.qualified(schema, "time_cohort_defaults")).orderBy("cohort_month")


def loan_book_load(spark: SparkSession, folder: str, schema: str = CLEAN_SCHEMA) -> DataFrame:
    """Load delivered customers and loans, collapse re-delivered copies, write clean tables.

    Columns are read with their declared types.  Faulty values are kept as
    delivered.  The dimension tables are copied alongside, so the schema is
    a whole book that :class:`~loanlens.sources.book.CatalogBook` reads
    without collapsing copies again.  Returns rows read, rows written and
    copies dropped for customers and loans.
    """
    catalog.ensure_schema(spark, schema, "Clean loan book: one row per id")
    for table in ("dim_state", "dim_city", "institutions"):
        catalog.save(read_table(spark, folder, table), schema, table)
    frames = []
    for table in ("customers", "loans"):
        raw = read_table(spark, folder, table)
        written = catalog.save(raw.distinct(), schema, table)
        (rows_read,) = fetch_one(raw.agg(F.count(F.lit(1))))
        rows_read = F.lit(rows_read).cast("long")
        frames.append(
            written.agg(F.count(F.lit(1)).cast("long").alias("rows_written")).select(
                F.lit(table).alias("table_name"),
                rows_read.alias("rows_read"),
                "rows_written",
                (rows_read - F.col("rows_written")).cast("long").alias("copies_dropped"),
            )
        )
    return frames[0].unionByName(frames[1])


# Tutorial course checks --------------------------------------------------------------

# Graded queries and exercises with their published column lists and row ranges.
COURSE_CHECKS = (
    ("Q1", "defaulted_loans_with_names", ("loan_id", "customer_id", "full_name", "loan_amount", "disbursement_date"), (500, 700)),
    ("Q2", "loans_by_employment", ("employment_type", "loan_count"), (4, 4)),
    ("Q3", "avg_loan_by_status", ("loan_status", "avg_loan_amount_lakhs"), (4, 4)),
    ("Q4", "customers_above_average", ("customer_id", "full_name", "total_loan_amount", "total_amount_cr"), (20, 20)),
    ("Q5", "months_above_average", ("disbursement_month", "loan_count"), (10, 15)),
    ("Q6", "customer_ranking", ("customer_id", "full_name", "total_loan_amount", "rank_position"), (15, 15)),
    ("Q7", "top_defaulters_by_state", ("state_name", "customer_id", "full_name", "total_defaulted", "state_rank"), (10, 40)),
    ("Q8", "cumulative_defaults", ("default_month", "monthly_defaulted_cr", "cumulative_defaulted_cr"), (15, 25)),
    ("Q9", "disbursement_mom_change", ("disbursement_month", "loans_disbursed", "prev_month_loans", "mom_change"), (15, 25)),
    ("Q10", "worst_default_months", ("disbursement_month", "loans_disbursed", "defaulted_loans", "default_rate_pct", "rank_by_default_rate"), (10, 10)),
    ("E1", "defaulters_above_average", ("customer_id", "full_name", "total_loan_amount", "total_amount_cr"), (10, 100)),
    ("E2", "top_customers_by_employment", ("employment_type", "customer_id", "full_name", "total_loan_amount", "rank_position"), (8, 15)),
    ("E3", "cumulative_loan_count", ("disbursement_month", "monthly_loan_count", "cumulative_loan_count"), (1, None)),
    ("E4", "disbursement_mom_pct", ("disbursement_month", "loans_disbursed", "prev_month_loans", "mom_change_pct"), (1, None)),
)


def _course_result(spark: SparkSession, folder: str, query: str) -> DataFrame:
    b = tutorial.TutorialBook(spark, folder)
    loans, customers = b.loans(), b.customers()
    if query == "top_defaulters_by_state":
        return tutorial.top_defaulters_by_state(loans, customers, b.cities(), b.states())
    fn = getattr(tutorial, query)
    two = {
        "defaulted_loans_with_names", "loans_by_employment", "customers_above_average", "customer_ranking",
        "defaulters_above_average", "top_customers_by_employment",
    }
    return fn(loans, customers) if query in two else fn(loans)


def tutorial_course_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten graded queries and four exercises and check each against its contract.

    Each check is one small aggregate job; a query that fails to plan or run
    becomes a failed check row.  Extra laws: E3's running count never falls,
    E4's earliest month has no previous value.
    """
    rows = []
    for check, query, columns, (low, high) in COURSE_CHECKS:
        try:
            result = _course_result(spark, folder, query)
            columns_ok = tuple(result.columns) == columns
            n = result.count()
            extra = True
            if check == "E3":
                extra = quality.monotonic(result, "disbursement_month", "cumulative_loan_count").first().passed
            elif check == "E4":
                extra = quality.first_period_null(result, "disbursement_month", "prev_month_loans").first().passed
            range_ok = n >= low and (high is None or n <= high)
            rows.append((check, n, columns_ok, range_ok, bool(n > 0 and columns_ok and extra)))
        except (PySparkException, Py4JJavaError):
            rows.append((check, 0, False, False, False))
    schema = "check_name string, row_count bigint, columns_ok boolean, range_ok boolean, passed boolean"
    return spark.createDataFrame(rows, schema)
