"""What exchange rates do to the value of loans paid out in dollars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import money, month_key
from loanlens.operators.statistics import fetch_one
from loanlens.sources.book import Book

AS_OF = dt.date(2024, 7, 15)


def daily_rates(rates: DataFrame, last: dt.date) -> DataFrame:
    """(day, rate) for each day from the first quoted one to ``last``; a day without a quote keeps the one before."""
    # One row per quoted day is left, also where a day was delivered twice.
    quotes = rates.where(F.col("rate_date") <= F.lit(last)).groupBy("rate_date").agg(F.max("rupees_per_dollar").alias("rupees_per_dollar"))
    following = F.coalesce(F.date_sub(F.lead("rate_date").over(Window.orderBy("rate_date")), 1), F.lit(last))
    quotes = quotes.select("rate_date", following.alias("until"), F.col("rupees_per_dollar").cast("decimal(12,4)").alias("rate"))
    return quotes.select(F.explode(F.sequence("rate_date", "until")).alias("day"), "rate")


def exchange_gain_loss(loans: DataFrame, currencies: DataFrame, rates: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open dollar loans per month of disbursement: their value in rupees then and now.

    Loans are summed per day before they meet the rates.  A day before the first
    quote takes the first one.  Sums are exact and rounded once.
    """
    dollars = loans.join(currencies.where("currency = 'USD'").select("loan_id"), "loan_id")
    is_open = (F.col("disbursement_date") <= F.lit(as_of)) & ~F.col("loan_status").eqNullSafe("Closed")
    days = dollars.where(is_open).groupBy(F.col("disbursement_date").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum(money("loan_amount")).alias("usd"))
    quoted = F.col("rate_date") <= F.lit(as_of)
    rate = F.col("rupees_per_dollar")
    first, latest = fetch_one(rates.agg(F.min_by(rate, F.col("rate_date")), F.max_by(F.when(quoted, rate), F.when(quoted, F.col("rate_date")))))
    first = F.lit(first).cast("decimal(12,4)")
    today = F.coalesce(F.lit(latest).cast("decimal(12,4)"), first)
    valued = days.join(daily_rates(rates, as_of), "day", "left").withColumn("value", F.col("usd").cast("decimal(20,2)") * F.coalesce("rate", first))
    sums = valued.groupBy(month_key("day").alias("cohort_month")).agg(F.sum("n").alias("open_loans"), F.sum("usd").alias("usd"), F.sum("value").alias("value"))
    then, now = F.round("value", 2), F.round(F.col("usd").cast("decimal(20,2)") * today, 2)
    return sums.select(
        "cohort_month", "open_loans", F.col("usd").cast("double").alias("amount_usd"), then.cast("double").alias("booked_value_inr"),
        now.cast("double").alias("current_value_inr"), (now - then).cast("double").alias("exchange_gain_inr"),
    ).orderBy("cohort_month")


def exchange_gain_loss_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    b = Book(spark, folder)
    return exchange_gain_loss(b.loans("disbursement_date", "loan_status", "loan_amount"), b.raw("loan_currencies"), b.raw("exchange_rates"), as_of)
