"""Time analysis: default trend, institution timing, cohorts and losses.

Loans are grouped to one row per calendar month (or per institution) with
partial aggregation first; the windows that follow (shares, previous month,
running totals) run over those few rows only.  Institutions are a small,
checked dimension and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import bands
from loanlens.functions.columns import count_where, crores, in_units, money, month_key, pct, round_ratio
from loanlens.operators.periods import previous, running_sum, total
from loanlens.sources.book import Book


def defaulted():
    return F.col("loan_status") == "Defaulted"


def days_to_default():
    return F.datediff("default_date", "disbursement_date")


def data_check(raw_loans: DataFrame) -> DataFrame:
    """Loan count, first and last disbursement, calendar years, dated defaults.

    Copies are collapsed and loans reduced to years, so nothing is left to count as distinct.
    """
    years = raw_loans.select("loan_id", "disbursement_date", "default_date").distinct().groupBy(F.year("disbursement_date").alias("_y")).agg(
        F.count("loan_id").alias("_n"), F.min("disbursement_date").alias("_first"), F.max("disbursement_date").alias("_last"), F.count("default_date").alias("_d")
    )
    return years.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_loans"),
        F.min("_first").alias("earliest_disbursement"),
        F.max("_last").alias("latest_disbursement"),
        F.count("_y").cast("long").alias("year_span"),
        F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("loans_with_default_date"),
    )


def default_trend(loans: DataFrame) -> DataFrame:
    """Defaults per month of default, share of all defaults, change on the previous listed month."""
    per_month = (
        loans.where(F.col("default_date").isNotNull())
        .groupBy(month_key("default_date").alias("default_month"))
        .agg(F.count(F.lit(1)).cast("long").alias("total_defaults"))
    )
    prev = previous("total_defaults", "default_month")
    return per_month.select(
        "default_month",
        "total_defaults",
        pct("total_defaults", total("total_defaults")).alias("default_pct"),
        prev.alias("prev_month_defaults"),
        (F.col("total_defaults") - prev).alias("month_over_month_change"),
    ).orderBy("default_month")


def institution_default_timing(loans: DataFrame, institutions: DataFrame, min_defaults: int = 5) -> DataFrame:
    """Per institution name: defaults, mean days to default, defaulted crores."""
    dated = loans.where(F.col("default_date").isNotNull())
    per_id = dated.groupBy("institution_id").agg(
        count_where(defaulted()).alias("_defaults"),
        F.sum(days_to_default()).alias("_days"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(defaulted(), money("loan_amount"))).alias("_amount"),
    )
    names = institutions.select("institution_id", "institution_name")
    per_name = per_id.join(names, "institution_id").groupBy("institution_name").agg(
        F.sum("_defaults").cast("long").alias("total_defaults"),
        F.sum("_days").alias("_days"),
        F.sum("_n").alias("_n"),
        F.sum("_amount").alias("_amount"),
    )
    return (
        per_name.where(F.col("total_defaults") >= min_defaults)
        .select(
            "institution_name",
            "total_defaults",
            round_ratio("_days", "_n", 0).alias("avg_days_to_default"),
            crores(F.coalesce("_amount", F.lit(0))).alias("total_defaulted_cr"),
        )
        .orderBy("avg_days_to_default", "institution_name")
    )


def cohort_defaults(loans: DataFrame) -> DataFrame:
    """Default rate and risk label of each monthly disbursement cohort."""
    per_month = loans.groupBy(month_key("disbursement_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("long").alias("total_loans"),
        count_where(defaulted()).alias("defaulted_loans"),
    )
    return (
        per_month.withColumn("default_rate_pct", pct("defaulted_loans", "total_loans"))
        .withColumn("risk_classification", bands.band("default_rate_pct", bands.COHORT_RISK))
        .orderBy("cohort_month")
    )


def cumulative_loss(loans: DataFrame, as_published: bool = False) -> DataFrame:
    """Defaulted value per month of default, its running total, mean survival days.

    The running total is summed exactly and rounded once.  ``as_published``
    divides the monthly figure by ten lakh, as the published form does.
    """
    per_month = (
        loans.where(defaulted() & F.col("default_date").isNotNull())
        .groupBy(month_key("default_date").alias("default_month"))
        .agg(
            F.sum(money("loan_amount")).alias("_amount"),
            F.sum(days_to_default()).alias("_days"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    monthly = in_units("_amount", 1_000_000) if as_published else crores("_amount")
    return per_month.select(
        "default_month",
        monthly.alias("monthly_loss_cr"),
        crores(running_sum("_amount", "default_month")).alias("cumulative_loss_cr"),
        round_ratio("_days", "_n", 0).alias("avg_survival_days"),
    ).orderBy("default_month")


def repayment_trends(loans: DataFrame) -> DataFrame:
    """Closed, active and at-risk loans and closure rate per disbursement cohort."""
    s = F.col("loan_status")
    per_month = loans.groupBy(month_key("disbursement_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("long").alias("total_loans"),
        count_where(s == "Closed").alias("closed_count"),
        count_where(s == "Active").alias("active_count"),
        count_where(s.isin("Defaulted", "Overdue")).alias("at_risk_count"),
    )
    return per_month.withColumn("closure_rate_pct", pct("closed_count", "total_loans")).orderBy("cohort_month")


# Jobs over a book folder -------------------------------------------------------------


def time_data_check(spark: SparkSession, folder: str) -> DataFrame:
    return data_check(Book(spark, folder).raw("loans"))


def time_default_trend(spark: SparkSession, folder: str) -> DataFrame:
    return default_trend(Book(spark, folder).loans("default_date"))


def time_institution_default_timing(spark: SparkSession, folder: str) -> DataFrame:
    book = Book(spark, folder)
    cols = ("institution_id", "loan_status", "loan_amount", "disbursement_date", "default_date")
    return institution_default_timing(book.loans(*cols), book.raw("institutions"))


def time_cohort_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_defaults(Book(spark, folder).loans("disbursement_date", "loan_status"))


def time_cumulative_loss(spark: SparkSession, folder: str) -> DataFrame:
    cols = ("loan_status", "loan_amount", "disbursement_date", "default_date")
    return cumulative_loss(Book(spark, folder).loans(*cols))


def time_cumulative_loss_as_published(spark: SparkSession, folder: str) -> DataFrame:
    cols = ("loan_status", "loan_amount", "disbursement_date", "default_date")
    return cumulative_loss(Book(spark, folder).loans(*cols), as_published=True)


def time_repayment_trends(spark: SparkSession, folder: str) -> DataFrame:
    return repayment_trends(Book(spark, folder).loans("disbursement_date", "loan_status"))
