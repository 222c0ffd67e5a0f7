"""Portfolio health: size, status mix, size bands and the executive view.

Each ``*(loans)`` function takes distinct loans and returns a lazy
DataFrame; the ``portfolio_*(spark, folder)`` jobs read a book folder.
Amounts are summed as stored: negative principals and dollar amounts of
International loans are not corrected here (see the currency job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import bands
from loanlens.functions.columns import LAKH, count_where, crores, money, pct, round_ratio
from loanlens.operators.periods import total
from loanlens.sources.book import Book

AT_RISK = ("Defaulted", "Overdue")


def data_check(raw_loans: DataFrame) -> DataFrame:
    """Loan count, number of statuses and borrowers; copies count once.

    Loans are reduced to borrowers first, so that nothing is left to count as
    distinct but the few sets of statuses that borrowers have.
    """
    loans = raw_loans.select("loan_id", "customer_id", "loan_status").distinct()
    borrowers = loans.groupBy("customer_id").agg(F.count("loan_id").alias("_n"), F.sort_array(F.collect_set("loan_status")).alias("_s"))
    return borrowers.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_loans"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_s")))).cast("long").alias("status_types"),
        F.count("customer_id").cast("long").alias("unique_customers"),
    )


def status_distribution(loans: DataFrame) -> DataFrame:
    """Loans per status and their share of all loans, largest first."""
    per_status = loans.groupBy("loan_status").agg(F.count(F.lit(1)).alias("loan_count"))
    return per_status.select(
        "loan_status",
        F.col("loan_count").cast("long").alias("loan_count"),
        pct("loan_count", total("loan_count")).alias("percentage"),
    ).orderBy(F.desc("loan_count"), F.asc("loan_status"))


def scale(loans: DataFrame) -> DataFrame:
    """Borrowers, loans, value in crores and average size in lakhs."""
    agg = loans.agg(
        F.count_distinct("customer_id").cast("long").alias("total_customers"),
        F.count(F.lit(1)).cast("long").alias("total_loans"),
        F.sum(money("loan_amount")).alias("_value"),
    )
    return agg.select(
        "total_customers",
        "total_loans",
        crores("_value").alias("portfolio_value_cr"),
        round_ratio("_value", F.col("total_loans") * F.lit(LAKH), 2, numerator_places=2).alias(
            "avg_loan_size_lakh"
        ),
    )


def risk_concentration(loans: DataFrame) -> DataFrame:
    """Loans by size band with defaulted, overdue and active counts."""
    s = F.col("loan_status")
    return (
        loans.groupBy(bands.band("loan_amount", bands.LOAN_SIZE).alias("risk_band"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_loans"),
            count_where(s == "Defaulted").alias("defaulted_count"),
            count_where(s == "Overdue").alias("overdue_count"),
            count_where(s == "Active").alias("active_count"),
        )
        .orderBy(bands.band_order("risk_band", bands.LOAN_SIZE))
    )


def value_by_status(loans: DataFrame) -> DataFrame:
    """Value in crores per status, largest first."""
    per_status = loans.groupBy("loan_status").agg(F.sum(money("loan_amount")).alias("_value"))
    return per_status.select("loan_status", crores("_value").alias("total_value_cr")).orderBy(
        F.desc("total_value_cr"), F.asc("loan_status")
    )


def executive_dashboard(loans: DataFrame) -> DataFrame:
    """One row: status counts, value and value at risk, default rate, label."""
    s = F.col("loan_status")
    agg = loans.agg(
        F.count(F.lit(1)).cast("long").alias("total_loans"),
        count_where(s == "Active").alias("active_count"),
        count_where(s == "Defaulted").alias("defaulted_count"),
        count_where(s == "Overdue").alias("overdue_count"),
        F.sum(money("loan_amount")).alias("_value"),
        F.sum(F.when(s.isin(*AT_RISK), money("loan_amount"))).alias("_at_risk"),
    )
    rate = pct("defaulted_count", "total_loans")
    return agg.select(
        "total_loans",
        "active_count",
        "defaulted_count",
        "overdue_count",
        crores("_value").alias("portfolio_value_cr"),
        F.when(F.col("total_loans") > 0, crores(F.coalesce("_at_risk", F.lit(0)))).alias("at_risk_value_cr"),
        rate.alias("default_rate_pct"),
    ).withColumn("health_classification", bands.band("default_rate_pct", bands.HEALTH))


# Jobs over a book folder -------------------------------------------------------------

_COLS = ("customer_id", "loan_status", "loan_amount")


def portfolio_data_check(spark: SparkSession, folder: str) -> DataFrame:
    return data_check(Book(spark, folder).raw("loans"))


def portfolio_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return status_distribution(Book(spark, folder).loans("loan_status"))


def portfolio_scale(spark: SparkSession, folder: str) -> DataFrame:
    return scale(Book(spark, folder).loans(*_COLS))


def portfolio_risk_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return risk_concentration(Book(spark, folder).loans("loan_status", "loan_amount"))


def portfolio_value_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return value_by_status(Book(spark, folder).loans("loan_status", "loan_amount"))


def portfolio_executive_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return executive_dashboard(Book(spark, folder).loans("loan_status", "loan_amount"))
