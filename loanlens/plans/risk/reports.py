"""Customer risk: default rates by borrower segment and a collection list.

Loans are first reduced to one row per borrower (loan count, defaults,
amounts) with partial aggregation before the shuffle, and only then joined
to the borrower.  A borrower holding thousands of loans is thereby collapsed
map-side instead of making one join task hold all its loans, and both join
sides are one row per ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import bands
from loanlens.functions.columns import LAKH, count_where, crores, in_units, money, pct
from loanlens.operators.ranking import top_k
from loanlens.sources.book import Book


def defaulted():
    return F.col("loan_status") == "Defaulted"


def per_borrower(loans: DataFrame) -> DataFrame:
    """One row per borrower: loans, defaults, amount and defaulted amount."""
    return loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_loans"),
        count_where(defaulted()).alias("n_defaulted"),
        F.sum(money("loan_amount")).alias("amount"),
        F.sum(F.when(defaulted(), money("loan_amount"))).alias("defaulted_amount"),
    )


def borrowers(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Per-borrower loan figures joined to the borrower's attributes."""
    return per_borrower(loans).join(customers, "customer_id")


def data_check(raw_loans: DataFrame, distinct: bool = False) -> DataFrame:
    """Loan count, borrowers (reported twice), loan range, borrowers with a default.

    Copies are collapsed unless the loans are known to be ``distinct``.  Borrowers
    are counted by grouping them, without their loans' ids and amounts.
    """
    loans = raw_loans.select("loan_id", "customer_id", "loan_amount", "loan_status")
    loans = loans if distinct else loans.distinct()
    totals = loans.agg(F.count("loan_id").alias("total_loans"), F.min("loan_amount").alias("min_loan"), F.max("loan_amount").alias("max_loan"))
    people = loans.groupBy("customer_id").agg(F.max(defaulted()).alias("_d")).agg(
        F.count("customer_id").alias("unique_customers"),
        F.count("customer_id").alias("customers_with_loans"),
        F.count(F.when(F.col("_d"), F.col("customer_id"))).alias("customers_with_defaults"),
    )
    # One row each, which fill each other's gaps.
    columns = ("total_loans", "unique_customers", "customers_with_loans", "min_loan", "max_loan", "customers_with_defaults")
    return totals.unionByName(people, allowMissingColumns=True).agg(*(F.max(c).alias(c) for c in columns))


def _segment_rate(grouped_rows: DataFrame, keys, extra=()) -> DataFrame:
    return grouped_rows.groupBy(*keys).agg(
        F.sum("n_loans").cast("long").alias("total_loans"),
        F.sum("n_defaulted").cast("long").alias("defaulted_count"),
        F.count(F.lit(1)).cast("long").alias("n_borrowers"),
        *extra,
    ).withColumn("default_rate_pct", pct("defaulted_count", "total_loans"))


def by_credit_score(b: DataFrame, as_published: bool = False) -> DataFrame:
    """Distinct borrowers, defaults and default rate per credit-score band.

    ``as_published`` reports the loan count as ``total_customers``, as the
    published form of the report does.
    """
    seg = bands.band("cibil_score", bands.CREDIT_SCORE).alias("cibil_segment")
    g = _segment_rate(b, [seg])
    customers_col = "total_loans" if as_published else "n_borrowers"
    return g.select(
        "cibil_segment",
        F.col(customers_col).alias("total_customers"),
        "defaulted_count",
        "default_rate_pct",
    ).orderBy(bands.band_order("cibil_segment", bands.CREDIT_SCORE))


def by_age(b: DataFrame) -> DataFrame:
    """Loans, defaults, default rate and exposure in crores per age band."""
    seg = bands.band("age", bands.AGE).alias("age_segment")
    g = _segment_rate(b, [seg], [F.sum("amount").alias("_amount")])
    return g.select(
        "age_segment",
        "total_loans",
        "defaulted_count",
        "default_rate_pct",
        crores("_amount").alias("total_exposure_cr"),
    ).orderBy(bands.band_order("age_segment", bands.AGE))


def by_income(b: DataFrame, as_published: bool = False) -> DataFrame:
    """Loans, defaults, rate and defaulted value per income band.

    ``as_published`` uses the published bands (a gap between 600000 and
    600001) and scales the defaulted amount by lakhs under a crore label.
    """
    ladder = bands.INCOME_AS_PUBLISHED if as_published else bands.INCOME
    seg = bands.band("annual_income", ladder).alias("income_segment")
    g = _segment_rate(b, [seg], [F.sum("defaulted_amount").alias("_defaulted")])
    unit = LAKH if as_published else 10_000_000
    return g.select(
        "income_segment",
        "total_loans",
        "defaulted_count",
        "default_rate_pct",
        in_units(F.coalesce("_defaulted", F.lit(0)), unit).alias("defaulted_amount_cr"),
    ).orderBy(F.desc("defaulted_amount_cr"), bands.band_order("income_segment", ladder))


def by_employment_income(b: DataFrame, as_published: bool = False) -> DataFrame:
    """Loans, defaults and rate per employment type (as stored) and income band."""
    ladder = bands.INCOME_AS_PUBLISHED if as_published else bands.INCOME
    seg = bands.band("annual_income", ladder).alias("income_segment")
    g = _segment_rate(b, ["employment_type", seg])
    return g.select(
        "employment_type", "income_segment", "total_loans", "defaulted_count", "default_rate_pct"
    ).orderBy(
        F.desc("default_rate_pct"),
        F.asc_nulls_first("employment_type"),
        bands.band_order("income_segment", ladder),
    )


def customer_priority(b: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` borrowers with defaults scoring highest for collection.

    priority = 2 * defaults + defaulted amount / 1e5 + (800 - credit score) / 10.
    """
    scored = b.where(F.col("n_defaulted") > 0).select(
        "customer_id",
        F.col("n_defaulted").alias("default_count"),
        F.col("defaulted_amount").cast("double").alias("total_default_amount"),
        F.col("cibil_score").alias("min_cibil_score"),
    )
    scored = scored.withColumn(
        "priority_score",
        (F.col("default_count") * 2).cast("double")
        + F.col("total_default_amount") / F.lit(100000.0)
        + (F.lit(800) - F.col("min_cibil_score")).cast("double") / F.lit(10.0),
    )
    return top_k(scored, n, [F.desc("priority_score"), F.asc("customer_id")])


# Jobs over a book folder -------------------------------------------------------------

_LOAN_COLS = ("customer_id", "loan_status", "loan_amount")


def _borrowers(spark: SparkSession, folder: str, *customer_cols: str) -> DataFrame:
    book = Book(spark, folder)
    return borrowers(book.loans(*_LOAN_COLS), book.customers(*customer_cols))


def risk_data_check(spark: SparkSession, folder: str) -> DataFrame:
    return data_check(Book(spark, folder).raw("loans"))


def risk_by_credit_score(spark: SparkSession, folder: str) -> DataFrame:
    return by_credit_score(_borrowers(spark, folder, "cibil_score"))


def risk_by_credit_score_as_published(spark: SparkSession, folder: str) -> DataFrame:
    return by_credit_score(_borrowers(spark, folder, "cibil_score"), as_published=True)


def risk_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return by_age(_borrowers(spark, folder, "age"))


def risk_by_income(spark: SparkSession, folder: str) -> DataFrame:
    return by_income(_borrowers(spark, folder, "annual_income"))


def risk_by_income_as_published(spark: SparkSession, folder: str) -> DataFrame:
    return by_income(_borrowers(spark, folder, "annual_income"), as_published=True)


def risk_by_employment_income(spark: SparkSession, folder: str) -> DataFrame:
    return by_employment_income(_borrowers(spark, folder, "employment_type", "annual_income"))


def risk_by_employment_income_as_published(spark: SparkSession, folder: str) -> DataFrame:
    return by_employment_income(
        _borrowers(spark, folder, "employment_type", "annual_income"), as_published=True
    )


def risk_customer_priority(spark: SparkSession, folder: str) -> DataFrame:
    book = Book(spark, folder)
    return customer_priority(borrowers(book.loans(*_LOAN_COLS).where(defaulted()), book.customers("cibil_score")))
