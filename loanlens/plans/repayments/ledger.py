"""Which instalment each payment settles, and the loss to expect on what is unpaid.

Amounts are whole paise, and payments settle the oldest instalment first, as in
the reports beside this module.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import iso_date
from loanlens.operators.layout import dealt_by
from loanlens.plans.repayments.reports import (
    AS_OF, COLLECTIONS_SCHEMA, _book, ageing_bucket, days_past_due, instalment_plans, loss_given_default, paid_by_day, rupees,
)
from loanlens.plans.tutorial.reports import TutorialBook
from loanlens.sources import catalog
from loanlens.sources.book import Book

IN_DEFAULT = "In default"


def settled_dates(plans: DataFrame, paid: DataFrame) -> DataFrame:
    """(loan_id, settled): for each settled instalment, in order, the day from which on it stayed settled.

    What a loan had received may fall again when a payment is returned.  The
    least it has from a day on only grows, and each step of it settles the
    instalments it passes.
    """
    own = Window.partitionBy("loan_id").orderBy("day")
    later = own.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = paid.join(plans.where("emi > 0").select("loan_id", "emi", "tenure"), "loan_id").withColumn("received", F.sum("paid").over(own))
    days = days.withColumn("lasting", F.greatest(F.min("received").over(later), F.lit(0)))
    covered = F.least(F.call_function("div", F.col("lasting"), F.col("emi")), F.col("tenure"))
    days = days.withColumn("covered", covered).withColumn("before", F.coalesce(F.lag("covered").over(own), F.lit(0)))
    passed = F.array_repeat("day", (F.col("covered") - F.col("before")).cast("int"))
    return days.where("covered > before").groupBy("loan_id").agg(F.sort_array(F.flatten(F.collect_list(passed))).alias("settled"))


def received_totals(paid: DataFrame) -> DataFrame:
    return paid.groupBy("loan_id").agg(F.sum("paid").alias("received"))


def instalment_ledger(loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Every instalment of each loan disbursed by ``as_of``: what is due, what is settled, and since when.

    Loans meet their payments as one row each and are only then spread over their instalments.
    """
    plans = instalment_plans(loans).where(F.col("start") <= F.lit(as_of))
    paid = paid_by_day(payments.where(F.col("payment_date") <= F.lit(as_of)))
    rows = plans.where("tenure > 0").select("loan_id", "start", "emi", "tenure")
    rows = rows.join(received_totals(paid), "loan_id", "left").join(settled_dates(plans, paid), "loan_id", "left")
    numbers = F.explode(F.sequence(F.lit(1).cast("long"), F.col("tenure")))
    rows = rows.select("loan_id", "start", "emi", "received", "settled", numbers.alias("instalment"))
    rows = rows.withColumn("settled_date", F.get("settled", (F.col("instalment") - 1).cast("int")))
    due = F.add_months("start", F.col("instalment").cast("int"))
    rest = F.coalesce("received", F.lit(0)) - (F.col("instalment") - 1) * F.col("emi")
    return rows.select(
        "loan_id", "instalment", due.alias("due_date"), rupees("emi").alias("amount_due"),
        rupees(F.least(F.greatest(rest, F.lit(0)), F.col("emi"))).alias("amount_settled"), "settled_date",
        F.date_diff("settled_date", due).cast("long").alias("days_late"),
    )


def overpayments(loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Loans that received more than their whole plan, for refunds."""
    plans = instalment_plans(loans).where(F.col("start") <= F.lit(as_of))
    rows = plans.join(received_totals(paid_by_day(payments.where(F.col("payment_date") <= F.lit(as_of)))), "loan_id")
    over = F.col("received") - F.col("emi") * F.col("tenure")
    return rows.where(over > 0).select("loan_id", "customer_id", rupees(over).alias("amount_overpaid"))


def stage(day: Column) -> Column:
    """The ageing bucket of a loan ``late`` days behind at ``day``, or 'In default' for a loan that is far behind or was declared defaulted by then."""
    fell = F.coalesce(F.col("fell") <= day, F.lit(False)) | (F.col("late") > 90)
    return F.when(F.col("late").isNotNull() & fell, IN_DEFAULT).otherwise(ageing_bucket("late"))


def loan_loss_provision(loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Expected loss on unpaid loans by type and stage, from the default and loss rates seen over the last year.

    Each loan's stage is found for today and for a year ago from one sum over its payments.
    """
    now, ago = F.lit(as_of), F.add_months(F.lit(as_of), -12)
    paid = paid_by_day(payments.where(F.col("payment_date") <= now)).groupBy("loan_id").agg(
        F.sum("paid").alias("by_now"), F.sum(F.when(F.col("day") <= ago, F.col("paid"))).alias("by_then")
    )
    rows = instalment_plans(loans).where(F.col("start") <= now).withColumn("fell", iso_date("default_date")).join(paid, "loan_id", "left")
    for name, day, received in (("stage_then", ago, "by_then"), ("stage", now, "by_now")):
        rows = rows.withColumn("received", F.coalesce(received, F.lit(0))).withColumn("late", days_past_due(day)).withColumn(name, stage(day))
    rows = rows.withColumn("stage_then", F.when(F.col("start") <= ago, F.col("stage_then")))
    owed = (F.col("emi") * F.col("tenure") - F.col("received")).cast("decimal(18,0)")
    # One row per type and pair of stages is left here.
    cells = rows.groupBy("loan_type", "stage", "stage_then").agg(F.count(F.lit(1)).alias("loans"), F.sum(owed).alias("exposure"))
    fallen = F.sum(F.when(F.col("stage") == IN_DEFAULT, F.col("loans")).otherwise(0)) / F.sum("loans")
    chance = cells.where("stage_then is not null").groupBy(F.col("stage_then").alias("stage")).agg(fallen.alias("chance"))
    lost = loss_given_default(loans, payments, as_of).select("loan_type", F.try_divide("net_loss", "exposure_at_default").alias("loss_given_default"))
    sums = cells.where("stage != 'Paid off'").groupBy("loan_type", "stage").agg(F.sum("loans").alias("loans"), F.sum("exposure").alias("exposure"))
    rated = sums.join(chance, "stage", "left").join(lost, "loan_type", "left")
    rated = rated.withColumn("default_probability", F.when(F.col("stage") == IN_DEFAULT, 1.0).otherwise(F.col("chance")))
    return rated.select(
        "loan_type", "stage", "loans", rupees("exposure").alias("exposure"), "default_probability", "loss_given_default",
        (rupees("exposure") * F.col("default_probability") * F.col("loss_given_default")).alias("expected_loss"),
    ).orderBy("loan_type", "stage")


def instalment_ledger_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The ledger, kept as ``loan_collections.instalment_ledger``; refunds due go to ``loan_collections.overpayments``."""
    loans = TutorialBook(spark, folder).loans()
    # Copies of a payment are for the same loan, so they meet where the loan's payments do.
    payments = dealt_by(Book(spark, folder).raw("tutorial_repayments"), "loan_id").distinct()
    catalog.ensure_schema(spark, COLLECTIONS_SCHEMA)
    catalog.save(overpayments(loans, payments, as_of), COLLECTIONS_SCHEMA, "overpayments")
    return catalog.save(instalment_ledger(loans, payments, as_of), COLLECTIONS_SCHEMA, "instalment_ledger")


def loan_loss_provision_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return loan_loss_provision(*_book(spark, folder), as_of)
