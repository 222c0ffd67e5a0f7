"""Data-quality checks: table sizes, readiness, result contracts and rule audits.

Each check returns a DataFrame of findings.  Counting is done by Spark
aggregates over the tables; only the tiny parameter lists (expected tables,
rule names) are built on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.ranking import count_decreases, top_n_per_group
from loanlens.sources.book import Book
from loanlens.sources.tables import ALL_TABLES, read_table

# Expected minimum sizes of the investigation book (the small setup).
DEFAULT_EXPECTED = (
    ("dim_state", 18),
    ("dim_city", 45),
    ("institutions", 50),
    ("customers", 3000),
    ("loans", 5000),
)

AS_OF = dt.date(2024, 7, 15)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(spark: SparkSession, folder: str, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Stored rows of each table, copies included: one scan per table, one job."""
    return _union(
        [
            read_table(spark, folder, t).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in tables
        ]
    )


def _readable(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    try:
        df = read_table(spark, folder, name)
        df.count()  # opens every file's footer; raises if one is missing or damaged
        return df
    except (PySparkException, Py4JJavaError):
        return None


def table_readiness(
    spark: SparkSession,
    folder: str,
    expected: Sequence[tuple[str, int]] = DEFAULT_EXPECTED,
    exact: bool = False,
) -> DataFrame:
    """PASS / WARN / FAIL per expected table; a missing or unreadable table is a FAIL row, not an error."""
    frames = []
    for name, want in expected:
        df = _readable(spark, folder, name)
        if df is None:
            frames.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(want).cast("long").alias("expected_rows"),
                    F.lit(0).cast("long").alias("row_count"),
                    F.lit("FAIL").alias("status"),
                )
            )
            continue
        n = F.col("row_count")
        ok = (n == want) if exact else (n >= want)
        frames.append(
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(want).cast("long").alias("expected_rows"),
                "row_count",
                F.when(ok, "PASS").otherwise("WARN").alias("status"),
            )
        )
    return _union(frames)


def result_contract(result: DataFrame, columns: Sequence[str], rows: int | tuple[int, int]) -> DataFrame:
    """One row: row count, non-empty, exact column names, row count as expected, passed."""
    low, high = (rows, rows) if isinstance(rows, int) else rows
    columns_match = list(result.columns) == list(columns)
    n = F.col("row_count")
    return (
        result.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .withColumn("non_empty", n > 0)
        .withColumn("columns_match", F.lit(columns_match))
        .withColumn("rows_ok", n.between(low, high))
        .withColumn("passed", F.col("non_empty") & F.col("columns_match") & F.col("rows_ok"))
    )


def monotonic(result: DataFrame, order: str, value: str) -> DataFrame:
    """One row: rows checked, rows below the previous row's value, passed."""
    return count_decreases(result, order, value).withColumn(
        "decreases", F.coalesce("decreases", F.lit(0)).cast("long")
    ).withColumn("passed", F.col("decreases") == 0)


def first_period_null(result: DataFrame, period: str, previous: str) -> DataFrame:
    """One row: earliest period, whether its previous value is NULL, other NULLs, passed."""
    prev_null = F.col(previous).isNull()
    agg = result.agg(
        F.min(period).alias("earliest_period"),
        F.min_by(prev_null, F.col(period)).alias("earliest_is_null"),
        F.count_if(prev_null).alias("_nulls"),
    )
    other = (F.col("_nulls") - F.when(F.col("earliest_is_null"), 1).otherwise(0)).cast("long")
    return agg.select(
        F.col("earliest_period").cast("string").alias("earliest_period"),
        F.col("earliest_is_null"),
        other.alias("other_nulls"),
        (F.coalesce(F.col("earliest_is_null"), F.lit(False)) & (other == 0)).alias("passed"),
    )


# Loan-book audit ---------------------------------------------------------------------

# The eleven rules of the audit with the table each checks, in report order.
AUDIT_RULES = (
    ("placement_out_of_range", "institutions"),
    ("score_out_of_range", "customers"),
    ("income_not_positive", "customers"),
    ("employment_missing", "customers"),
    ("repeated_customer_rows", "customers"),
    ("negative_amount", "loans"),
    ("maturity_before_disbursement", "loans"),
    ("disbursement_after_as_of", "loans"),
    ("application_not_before_disbursement", "loans"),
    ("amount_in_dollars", "loans"),
    ("repeated_loan_rows", "loans"),
)


def _breaking(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """(rule_name, id) for every rule a row breaks, unpivoted in one pass."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return (
        df.select(F.col(key).alias("id"), F.explode(flags).alias("rule_name"))
        .where(F.col("rule_name").isNotNull())
    )


def _repeated(raw: DataFrame, key: str, rule: str) -> DataFrame:
    return (
        raw.select(key)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.lit(rule).alias("rule_name"), F.col(key).alias("id"))
    )


def loan_book_audit(
    institutions: DataFrame, raw_customers: DataFrame, raw_loans: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Rows breaking each rule: distinct offending ids and the ten smallest of them.

    Rules are applied as the rows are read; only offending ids travel, and
    copies of a row are collapsed among them.
    """
    today = F.lit(as_of)
    broken = _union(
        [
            _breaking(
                institutions,
                "institution_id",
                {"placement_out_of_range": ~F.col("placement_rate").between(0, 100)},
            ).select("rule_name", "id"),
            _breaking(
                raw_customers,
                "customer_id",
                {
                    "score_out_of_range": ~F.col("cibil_score").between(300, 900),
                    "income_not_positive": F.col("annual_income") <= 0,
                    "employment_missing": F.col("employment_type").isNull(),
                },
            ).select("rule_name", "id"),
            _repeated(raw_customers, "customer_id", "repeated_customer_rows"),
            _breaking(
                raw_loans,
                "loan_id",
                {
                    "negative_amount": F.col("loan_amount") < 0,
                    "maturity_before_disbursement": F.col("maturity_date") < F.col("disbursement_date"),
                    "disbursement_after_as_of": F.col("disbursement_date") > today,
                    "application_not_before_disbursement": F.col("application_date") >= F.col("disbursement_date"),
                    "amount_in_dollars": F.col("program_type") == "International",
                },
            ).select("rule_name", "id"),
            _repeated(raw_loans, "loan_id", "repeated_loan_rows"),
        ]
    ).distinct()
    counts = broken.groupBy("rule_name").agg(F.count(F.lit(1)).cast("long").alias("violations"))
    # At most ten ids per rule leave each map task (partial group limit).
    smallest = top_n_per_group(broken, ["rule_name"], [F.asc("id")], 10, "_r")
    samples = smallest.groupBy("rule_name").agg(F.array_sort(F.collect_list("id")).alias("sample_ids"))
    spark = raw_loans.sparkSession
    rules = spark.createDataFrame(
        [(i, r, t) for i, (r, t) in enumerate(AUDIT_RULES)], "_order int, rule_name string, table_name string"
    )
    return (
        rules.join(counts, "rule_name", "left")
        .join(samples, "rule_name", "left")
        .select(
            "rule_name",
            "table_name",
            F.coalesce("violations", F.lit(0).cast("long")).alias("violations"),
            F.coalesce("sample_ids", F.array().cast(T.ArrayType(T.LongType()))).alias("sample_ids"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


# Jobs over a book folder -------------------------------------------------------------

def dq_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return row_counts(spark, folder)


def dq_table_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return table_readiness(spark, folder)


def dq_result_contract(spark: SparkSession, folder: str) -> DataFrame:
    from loanlens.plans.tutorial.reports import TutorialBook, loans_by_employment

    b = TutorialBook(spark, folder)
    return result_contract(loans_by_employment(b.loans(), b.customers()), ["employment_type", "loan_count"], 4)


def dq_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    from loanlens.plans.tutorial.reports import TutorialBook, cumulative_loan_count

    result = cumulative_loan_count(TutorialBook(spark, folder).loans())
    return monotonic(result, "disbursement_month", "cumulative_loan_count")


def dq_first_period_null(spark: SparkSession, folder: str) -> DataFrame:
    from loanlens.plans.tutorial.reports import TutorialBook, disbursement_mom_pct

    result = disbursement_mom_pct(TutorialBook(spark, folder).loans())
    return first_period_null(result, "disbursement_month", "prev_month_loans")


def loan_book_audit_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    b = Book(spark, folder)
    return loan_book_audit(b.raw("institutions"), b.raw("customers"), b.raw("loans"), as_of)
