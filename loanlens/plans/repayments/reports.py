"""What borrowers owed, paid and still owe, from every payment of the tutorial book.

Instalment ``k`` of a loan, from 1 to its tenure, is ``monthly_emi`` and falls
due ``k`` calendar months after disbursement.  Payments settle the oldest
instalment first.  Re-delivered copies of a payment count once, returned
payments have a minus sign and subtract.  Amounts are whole paise, so every
comparison is exact.

Payments are summed per loan and day (or month) before they meet anything else:
a loan with very many payments reaches a window as one row per day at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import iso_date, money, month_key, pct, round_ratio
from loanlens.plans.tutorial.reports import TutorialBook, defaulted
from loanlens.sources import catalog
from loanlens.sources.book import Book

AS_OF = dt.date(2024, 7, 15)
COLLECTIONS_SCHEMA = "loan_collections"


def paise(amount: str) -> Column:
    return (money(amount) * 100).cast("long")


def rupees(amount: str | Column) -> Column:
    """Whole paise as rupees."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast("double") / 100


def instalment_plans(loans: DataFrame) -> DataFrame:
    """``loans`` with the disbursement as a date ``start`` and the instalment ``emi`` in paise."""
    return loans.withColumns({"start": iso_date("disbursement_date"), "emi": paise("monthly_emi"), "tenure": F.coalesce("tenure_months", F.lit(0))})


def paid_by_day(payments: DataFrame) -> DataFrame:
    """(loan_id, day, paid) from distinct payments."""
    return payments.groupBy("loan_id", F.col("payment_date").alias("day")).agg(F.sum(paise("amount_paid")).alias("paid"))


def instalments_due(day: Column) -> Column:
    """Instalments of a plan that have fallen due by ``day``."""
    months = (F.year(day) - F.year("start")) * 12 + F.month(day) - F.month("start")
    reached = F.when(F.add_months("start", months) <= day, months).otherwise(months - 1)
    return F.greatest(F.least(reached, F.col("tenure")), F.lit(0)).cast("long")


def days_past_due(day: Column) -> Column:
    """Days since the oldest instalment that ``received`` leaves open fell due; NULL if none is open."""
    covered = F.when(F.col("emi") > 0, F.call_function("div", F.greatest("received", F.lit(0)), F.col("emi"))).otherwise(F.col("tenure"))
    oldest = F.add_months("start", (covered + 1).cast("int"))
    return F.when(covered < F.col("tenure"), F.greatest(F.date_diff(day, oldest), F.lit(0))).cast("long")


def ageing_bucket(days: str) -> Column:
    d = F.col(days)
    late = F.when(d == 0, "Current").when(d <= 30, "1-30").when(d <= 60, "31-60").when(d <= 90, "61-90").otherwise("90+")
    return F.when(d.isNull(), "Paid off").otherwise(late)


def arrears_ageing(loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Each loan disbursed by ``as_of``: what was due, what came in, and how late the oldest open instalment is."""
    day = F.lit(as_of)
    received = paid_by_day(payments.where(F.col("payment_date") <= day)).groupBy("loan_id").agg(F.sum("paid").alias("received"))
    plans = instalment_plans(loans).where(F.col("start") <= day)
    rows = plans.join(received, "loan_id", "left").withColumn("received", F.coalesce("received", F.lit(0)))
    rows = rows.withColumns({"due": instalments_due(day) * F.col("emi"), "late": days_past_due(day)})
    return rows.select(
        "loan_id",
        "customer_id",
        rupees("due").alias("amount_due"),
        rupees("received").alias("amount_received"),
        rupees(F.greatest(F.col("due") - F.col("received"), F.lit(0))).alias("arrears"),
        F.coalesce("late", F.lit(0)).cast("long").alias("days_past_due"),
        ageing_bucket("late").alias("bucket"),
    )


def unmatched_payments(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments booked on a loan that is not in the book."""
    return payments.join(loans.select("loan_id"), "loan_id", "left_anti").select("payment_id", "loan_id", "payment_date", "amount_paid")


def delinquency_roll_rates(loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """How many loans moved from each ageing bucket to each other one between month ends.

    A loan has one row for the month of its disbursement and one for each month
    with payments.  What it had received by then holds until the next of them, so
    the month ends in between are listed only there and never shuffled.
    """
    last = (as_of + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)
    none = F.lit(None)
    plans = instalment_plans(loans).where(F.col("start") <= F.lit(last))
    plans = plans.select("loan_id", F.last_day("start").alias("day"), F.lit(0).cast("long").alias("paid"), "start", "emi", "tenure")
    paid = payments.where(F.col("payment_date") <= F.lit(last)).select(
        "loan_id", F.last_day("payment_date").alias("day"), paise("amount_paid").alias("paid"),
        none.cast("date").alias("start"), none.cast("long").alias("emi"), none.cast("long").alias("tenure"),
    )
    months = plans.unionByName(paid).groupBy("loan_id", "day").agg(F.sum("paid").alias("paid"), *(F.max(c).alias(c) for c in ("start", "emi", "tenure")))
    by_loan = Window.partitionBy("loan_id").orderBy("day")
    months = months.withColumns({
        "received": F.sum("paid").over(by_loan),
        **{c: F.max(c).over(by_loan) for c in ("start", "emi", "tenure")},
        "next": F.lead("day").over(by_loan),
    })
    known = ("received", "start", "emi", "tenure")
    months = months.withColumns({f"{c}_before": F.lag(c).over(by_loan) for c in known})
    until = F.coalesce(F.add_months(F.trunc("next", "month"), -1), F.lit(last.replace(day=1)))
    ends = F.transform(F.sequence(F.trunc("day", "month"), until, F.expr("interval 1 month")), F.last_day)
    states = months.where(F.col("start").isNotNull()).select("day", *known, *(f"{c}_before" for c in known), F.explode(ends).alias("end"))
    states = states.withColumn("late", days_past_due(F.col("end"))).withColumn("to_bucket", ageing_bucket("late"))
    # At the month end before a row's first one, the loan stood as in the row before; none stands for a loan not yet disbursed.
    states = states.withColumns({c: F.when(F.col("end") == F.col("day"), F.col(f"{c}_before")).otherwise(F.col(c)) for c in known})
    moves = states.where(F.col("start").isNotNull()).withColumn("late", days_past_due(F.last_day(F.add_months("end", -1))))
    moves = moves.withColumn("from_bucket", ageing_bucket("late"))
    counts = moves.groupBy(month_key("end").alias("month"), "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    # One row per month and pair of buckets is left here.
    before = F.sum("loans").over(Window.partitionBy("month", "from_bucket"))
    return counts.withColumn("roll_rate_pct", pct("loans", before)).orderBy("month", "from_bucket", "to_bucket")


def loss_given_default(loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per loan type, what defaulted loans still owed at default and how much of it came back."""
    plans = instalment_plans(loans).withColumn("fell", iso_date("default_date")).where(defaulted() & (F.col("fell") <= F.lit(as_of)))
    paid = paid_by_day(payments.where(F.col("payment_date") <= F.lit(as_of)))
    sides = paid.join(plans.select("loan_id", "fell"), "loan_id").groupBy("loan_id").agg(
        F.sum(F.when(F.col("day") <= F.col("fell"), F.col("paid"))).alias("before"),
        F.sum(F.when(F.col("day") > F.col("fell"), F.col("paid"))).alias("after"),
    )
    zero = F.lit(0).cast("long")
    owed = plans.join(sides, "loan_id", "left").withColumn("exposure", F.greatest(F.col("emi") * F.col("tenure") - F.coalesce("before", zero), zero))
    owed = owed.withColumn("recovered", F.least(F.greatest(F.coalesce("after", zero), zero), F.col("exposure")))
    sums = owed.groupBy("loan_type").agg(
        F.count(F.lit(1)).alias("defaulted_loans"),
        *(F.sum(F.col(c).cast("decimal(18,0)")).alias(c) for c in ("exposure", "recovered")),
    )
    lost = F.col("exposure") - F.col("recovered")
    return sums.select(
        "loan_type",
        "defaulted_loans",
        rupees("exposure").alias("exposure_at_default"),
        rupees("recovered").alias("recovered_amount"),
        rupees(lost).alias("net_loss"),
        round_ratio(lost * 100, "exposure").alias("loss_given_default_pct"),
    ).orderBy("loan_type")


def repayment_behaviour_trends(loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per month, the instalments that fell due, what was collected, and how many were settled on time.

    A loan joins its payments as one row.  What it had received on a row's day
    holds until the next row's, so the instalments due in between are listed
    only there and never shuffled.  Copies of a loan count once.
    """
    day, none = F.lit(as_of), F.lit(None).cast("long")
    # Only a loan's own row has a tenure, so that payments of unknown loans can be told apart.
    plans = instalment_plans(loans).select("loan_id", F.col("start").alias("day"), none.alias("paid"), "emi", "tenure")
    paid = paid_by_day(payments.where(F.col("payment_date") <= day)).select("loan_id", "day", "paid", none.alias("emi"), none.alias("tenure"))
    by_day = Window.partitionBy("loan_id").orderBy("day")
    # In the same order, so that the rows are sorted once.
    own = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = plans.unionByName(paid).withColumns({
        "start": F.max(F.when(F.col("tenure").isNotNull(), F.col("day"))).over(own),
        "emi": F.max("emi").over(own),
        "tenure": F.max("tenure").over(own),
        "by_then": F.coalesce(F.sum("paid").over(by_day), F.lit(0)),
        "by_now": F.coalesce(F.sum("paid").over(own), F.lit(0)),
        "next": F.lead("day").over(by_day),
        "place": F.row_number().over(by_day),
    }).where(F.col("tenure").isNotNull())
    # A loan without a readable start has one instalment, its last, in no known month.
    undated = F.col("start").isNull() & (F.col("place") == 1) & (F.col("tenure") > 0)
    earlier = F.when(undated, F.col("tenure") - 1).otherwise(instalments_due(F.date_sub("day", 1)))
    days = days.withColumns({"earlier": earlier, "so_far": instalments_due(F.coalesce(F.date_sub("next", 1), day))})
    # The first number stands for the row itself, the others for instalments.
    days = days.select("day", "paid", "start", "emi", "by_then", "by_now", "earlier", F.explode(F.sequence("earlier", "so_far")).alias("k"))
    is_due, wanted = F.col("k") > F.col("earlier"), F.col("k") * F.col("emi")
    days = days.withColumns({"day": F.when(is_due, F.add_months("start", F.col("k").cast("int"))).otherwise(F.col("day")), "paid": F.when(~is_due, F.col("paid"))})
    months = days.where(is_due | F.col("paid").isNotNull()).groupBy(month_key("day").alias("month")).agg(
        F.count_if(is_due).alias("instalments_due"),
        F.coalesce(F.sum(F.when(is_due, F.col("emi")).cast("decimal(18,0)")), F.lit(0)).alias("due"),
        F.coalesce(F.sum(F.col("paid").cast("decimal(18,0)")), F.lit(0)).alias("collected"),
        F.count_if(is_due & (F.col("by_then") >= wanted)).alias("settled_on_time"),
        F.count_if(is_due & (F.col("by_now") >= wanted)).alias("settled_to_date"),
    )
    return months.select(
        "month", "instalments_due", rupees("due").alias("amount_due"), rupees("collected").alias("amount_collected"),
        "settled_on_time", "settled_to_date", pct("settled_on_time", "instalments_due").alias("on_time_pct"),
    ).orderBy("month")


# Jobs over a book folder -------------------------------------------------------------


def _book(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return TutorialBook(spark, folder).loans(), Book(spark, folder).table("tutorial_repayments")


def arrears_ageing_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Arrears of every loan; payments of unknown loans go to the table ``loan_collections.unmatched_payments``."""
    loans, payments = _book(spark, folder)
    catalog.ensure_schema(spark, COLLECTIONS_SCHEMA)
    catalog.save(unmatched_payments(loans, payments), COLLECTIONS_SCHEMA, "unmatched_payments")
    return arrears_ageing(loans, payments, as_of)


def delinquency_roll_rates_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return delinquency_roll_rates(*_book(spark, folder), as_of)


def loss_given_default_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return loss_given_default(*_book(spark, folder), as_of)


def repayment_behaviour_trends_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return repayment_behaviour_trends(*_book(spark, folder), as_of)
