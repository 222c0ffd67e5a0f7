"""Tutorial book reports: samples, borrower totals, rankings and monthly series.

The tutorial book keeps dates as ISO text, so a month is the first seven
characters of the stored text and a day is the text read as a date.
Borrower totals are aggregated before any join to names; monthly series are
reduced to one row per month before their windows run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import LAKH, count_where, iso_date, pct, pct_change, round_ratio, text_month
from loanlens.operators.periods import following, previous, remaining_sum, running_sum, total
from loanlens.operators.ranking import (
    equal_count_bucket,
    global_rank,
    tie_ranks,
    top_k,
    top_n_per_group,
)
from loanlens.operators.statistics import fetch_one
from loanlens.sources.tables import read_table


def defaulted() -> Column:
    return F.col("loan_status") == "Defaulted"


class TutorialBook:
    """The four tutorial tables of a folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def loans(self) -> DataFrame:
        return read_table(self.spark, self.folder, "tutorial_loans")

    def customers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "tutorial_customers")

    def cities(self) -> DataFrame:
        return read_table(self.spark, self.folder, "tutorial_cities")

    def states(self) -> DataFrame:
        return read_table(self.spark, self.folder, "tutorial_states")


def default_rate_by_channel(loans: DataFrame) -> DataFrame:
    """Default rate and lift of each source channel and loan type, with a row for all of either.

    Loans are counted once per pair; the subtotals add up those few counts.
    """
    count = F.count(F.lit(1)).cast("decimal(18,0)")
    pairs = loans.groupBy("source_channel", "loan_type").agg(count.alias("n"), F.sum(defaulted().cast("int")).cast("decimal(18,0)").alias("d"))
    book = Window.partitionBy()
    pairs = pairs.withColumns({"all_n": F.sum("n").over(book), "all_d": F.sum("d").over(book)})
    rows = pairs.cube("source_channel", "loan_type").agg(
        F.sum("n").alias("n"), F.sum("d").alias("d"), F.min("all_n").alias("all_n"), F.min("all_d").alias("all_d"),
        F.grouping("source_channel").alias("any_channel"), F.grouping("loan_type").alias("any_type"),
    )
    return rows.where("any_channel + any_type < 2").select(
        F.when(F.col("any_channel") == 1, "All").otherwise(F.col("source_channel")).alias("source_channel"),
        F.when(F.col("any_type") == 1, "All").otherwise(F.col("loan_type")).alias("loan_type"),
        F.col("n").cast("long").alias("total_loans"),
        F.col("d").cast("long").alias("defaulted_loans"),
        pct("d", "n").alias("default_rate_pct"),
        F.when(F.col("all_d") > 0, round_ratio(F.col("d") * F.col("all_n"), F.col("n") * F.col("all_d"))).alias("lift"),
    )


def default_rate_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    return default_rate_by_channel(TutorialBook(spark, folder).loans())


# Samples and summaries ---------------------------------------------------------------


def sample(loans: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` loans with their key columns (no order promised)."""
    return loans.select("loan_id", "customer_id", "loan_amount", "loan_status", "disbursement_date").limit(n)


def defaulted_sample(loans: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` defaulted loans with their default dates."""
    return loans.where(defaulted()).select(
        "loan_id", "customer_id", "loan_amount", "loan_status", "default_date"
    ).limit(n)


def status_summary(loans: DataFrame) -> DataFrame:
    """Loans, total and average amount per status, busiest first."""
    g = loans.groupBy("loan_status").agg(
        F.count(F.lit(1)).cast("long").alias("loan_count"),
        F.sum("loan_amount").cast("long").alias("total_amount"),
    )
    return g.withColumn("avg_amount", round_ratio("total_amount", "loan_count", 2)).orderBy(
        F.desc("loan_count"), "loan_status"
    )


def avg_loan_by_status(loans: DataFrame) -> DataFrame:
    """Mean loan size in lakhs per status, largest first."""
    g = loans.groupBy("loan_status").agg(F.sum("loan_amount").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return g.select(
        "loan_status", round_ratio("_s", F.col("_n") * F.lit(LAKH), 2).alias("avg_loan_amount_lakhs")
    ).orderBy(F.desc("avg_loan_amount_lakhs"), "loan_status")


def largest_defaults(loans: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest defaulted loans with the borrower's name and employment."""
    joined = loans.where(defaulted()).join(
        customers.select("customer_id", "full_name", "employment_type"), "customer_id"
    )
    kept = top_k(joined, n, [F.desc("loan_amount"), F.asc("loan_id")])
    return kept.select("full_name", "employment_type", "loan_amount", "loan_status")


def defaulted_loans_with_names(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Every defaulted loan with its borrower's name, largest first."""
    return (
        loans.where(defaulted())
        .join(customers.select("customer_id", "full_name"), "customer_id")
        .select("loan_id", "customer_id", "full_name", "loan_amount", "disbursement_date")
        .orderBy(F.desc("loan_amount"), "loan_id")
    )


def loans_by_employment(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Loans per borrower employment type.

    Loans are counted per borrower first, so the join carries one row per
    borrower rather than one per loan.
    """
    per = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per.join(customers.select("customer_id", "employment_type"), "customer_id")
        .groupBy("employment_type")
        .agg(F.sum("_n").cast("long").alias("loan_count"))
        .orderBy(F.desc("loan_count"), "employment_type")
    )


# Borrower totals ---------------------------------------------------------------------


def borrower_totals(loans: DataFrame, customers: DataFrame, *customer_cols: str) -> DataFrame:
    """One row per borrower found in ``customers``: total borrowing and defaults."""
    per = loans.groupBy("customer_id").agg(
        F.sum("loan_amount").cast("long").alias("total_loan_amount"),
        count_where(defaulted()).alias("_defaults"),
    )
    return per.join(customers.select("customer_id", *customer_cols), "customer_id")


def _above_mean(totals: DataFrame) -> DataFrame:
    """Borrowers strictly above the mean total, compared exactly as integers."""
    s, n = fetch_one(totals.agg(F.sum("total_loan_amount"), F.count(F.lit(1))))
    return totals.where(F.col("total_loan_amount").cast("decimal(38,0)") * F.lit(n) > F.lit(s))


def customers_above_average(loans: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """Borrowers above the average borrower's total, the ``n`` largest."""
    above = _above_mean(borrower_totals(loans, customers, "full_name"))
    kept = top_k(above, n, [F.desc("total_loan_amount"), F.asc("customer_id")])
    return kept.select(
        "customer_id",
        "full_name",
        "total_loan_amount",
        round_ratio("total_loan_amount", 10_000_000, 2).alias("total_amount_cr"),
    )


def defaulters_above_average(loans: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Borrowers with a default and an above-average total, the ``n`` largest."""
    above = _above_mean(borrower_totals(loans, customers, "full_name")).where(F.col("_defaults") > 0)
    kept = top_k(above, n, [F.desc("total_loan_amount"), F.asc("customer_id")])
    return kept.select(
        "customer_id",
        "full_name",
        "total_loan_amount",
        round_ratio("total_loan_amount", 10_000_000, 2).alias("total_amount_cr"),
    )


def customer_ranking(loans: DataFrame, customers: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` largest borrowers with rank positions 1..n."""
    totals = borrower_totals(loans, customers, "full_name")
    kept = top_k(totals, n, [F.desc("total_loan_amount"), F.asc("customer_id")], rank_col="rank_position")
    return kept.select("customer_id", "full_name", "total_loan_amount", "rank_position")


def top_customers_by_employment(loans: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest borrowers within each employment type."""
    totals = borrower_totals(loans, customers, "full_name", "employment_type")
    ranked = top_n_per_group(
        totals, ["employment_type"], [F.desc("total_loan_amount"), F.asc("customer_id")], n, "rank_position"
    )
    return ranked.select(
        "employment_type", "customer_id", "full_name", "total_loan_amount", "rank_position"
    ).orderBy("employment_type", "rank_position")


def customer_amount_ranks(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Every borrower's rank and dense rank by total within employment type and bracket."""
    totals = borrower_totals(loans, customers, "employment_type", "income_bracket")
    ranked = tie_ranks(
        totals,
        "total_loan_amount",
        by=["employment_type", "income_bracket"],
        rank_col="amount_rank",
        dense_col="amount_dense_rank",
    )
    return ranked.select(
        "employment_type", "income_bracket", "customer_id", "total_loan_amount", "amount_rank", "amount_dense_rank"
    )


def customer_amount_quartiles(loans: DataFrame, customers: DataFrame, buckets: int = 4) -> DataFrame:
    """All borrowers cut into ``buckets`` equal-count groups, largest totals first."""
    totals = borrower_totals(loans, customers).select("customer_id", "total_loan_amount")
    ranked = global_rank(totals, [F.desc("total_loan_amount"), F.asc("customer_id")], "_rank")
    # Counted from the ranking's checkpoint, not by aggregating the loans again.
    (n,) = fetch_one(ranked.agg(F.count(F.lit(1))))
    return ranked.select(
        "customer_id", "total_loan_amount", equal_count_bucket("_rank", n, buckets).alias("quartile")
    )


def customers_over_threshold(loans: DataFrame, threshold: int = 100_000) -> DataFrame:
    """Borrowers (in the loans table) whose total borrowing exceeds ``threshold``."""
    return (
        loans.groupBy("customer_id")
        .agg(F.sum("loan_amount").cast("long").alias("total"))
        .where(F.col("total") > threshold)
    )


def first_last_loan(loans: DataFrame) -> DataFrame:
    """Per borrower: first and latest loan by disbursement date, and loan count."""
    d = iso_date("disbursement_date")
    key = F.struct(d.alias("d"), F.col("loan_id").alias("id"))
    g = loans.groupBy("customer_id").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"), F.count(F.lit(1)).cast("long").alias("loan_count")
    )
    return g.select(
        "customer_id",
        F.col("_first.id").alias("first_loan_id"),
        F.col("_first.d").alias("first_disbursement_date"),
        F.col("_last.id").alias("last_loan_id"),
        F.col("_last.d").alias("last_disbursement_date"),
        "loan_count",
    )


def top_defaulters_by_state(
    loans: DataFrame, customers: DataFrame, cities: DataFrame, states: DataFrame, n: int = 2
) -> DataFrame:
    """In each state, the ``n`` borrowers with the largest defaulted amounts."""
    per = loans.where(defaulted()).groupBy("customer_id").agg(
        F.sum("loan_amount").cast("long").alias("total_defaulted")
    )
    places = cities.select("city_id", "state_id").join(
        states.select("state_id", "state_name"), "state_id"
    )
    located = per.join(customers.select("customer_id", "full_name", "city_id"), "customer_id").join(
        places, "city_id"
    )
    ranked = top_n_per_group(
        located, ["state_name"], [F.desc("total_defaulted"), F.asc("customer_id")], n, "state_rank"
    )
    return ranked.select("state_name", "customer_id", "full_name", "total_defaulted", "state_rank").orderBy(
        "state_name", "state_rank"
    )


def top_customers_by_state(
    loans: DataFrame, customers: DataFrame, cities: DataFrame, states: DataFrame, n: int = 3
) -> DataFrame:
    """In each state, the ``n`` borrowers with the largest total borrowing, for targeted outreach.

    Loans are summed per borrower before the join to names and places; the
    per-state ranking keeps at most ``n`` rows per state from each map
    partition before its shuffle.  Ties go to the lower customer id.
    """
    places = cities.select("city_id", "state_id").join(
        states.select("state_id", "state_name"), "state_id"
    )
    located = borrower_totals(loans, customers, "full_name", "city_id").join(places, "city_id")
    ranked = top_n_per_group(
        located, ["state_name"], [F.desc("total_loan_amount"), F.asc("customer_id")], n, "state_rank"
    )
    return ranked.select("state_name", "customer_id", "full_name", "total_loan_amount", "state_rank").orderBy(
        "state_name", "state_rank"
    )


def top_loans_by_segment(loans: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest loans within each borrower income bracket."""
    joined = loans.select("loan_id", "customer_id", "loan_amount").join(
        customers.select("customer_id", "income_bracket"), "customer_id"
    )
    ranked = top_n_per_group(
        joined, ["income_bracket"], [F.desc("loan_amount"), F.asc("loan_id")], n, "segment_rank"
    )
    return ranked.select("income_bracket", "loan_id", "customer_id", "loan_amount", "segment_rank").orderBy(
        "income_bracket", "segment_rank"
    )


# Monthly series ----------------------------------------------------------------------


def monthly(loans: DataFrame, month: str = "disbursement_month") -> DataFrame:
    """Loans and amount per disbursement month (first seven characters of the date)."""
    return loans.groupBy(text_month("disbursement_date").alias(month)).agg(
        F.count(F.lit(1)).cast("long").alias("_count"),
        F.sum("loan_amount").cast("long").alias("_amount"),
        count_where(defaulted()).alias("_defaulted"),
    )


def cumulative_defaults(loans: DataFrame) -> DataFrame:
    """Defaulted crores per month of default and the exact running total."""
    g = (
        loans.where(defaulted() & F.col("default_date").isNotNull())
        .groupBy(text_month("default_date").alias("default_month"))
        .agg(F.sum("loan_amount").alias("_amount"))
    )
    return g.select(
        "default_month",
        round_ratio("_amount", 10_000_000).alias("monthly_defaulted_cr"),
        round_ratio(running_sum("_amount", "default_month"), 10_000_000).alias("cumulative_defaulted_cr"),
    ).orderBy("default_month")


def cumulative_loan_count(loans: DataFrame) -> DataFrame:
    m = monthly(loans)
    return m.select(
        "disbursement_month",
        F.col("_count").alias("monthly_loan_count"),
        running_sum("_count", "disbursement_month").cast("long").alias("cumulative_loan_count"),
    ).orderBy("disbursement_month")


def disbursement_mom_change(loans: DataFrame) -> DataFrame:
    m = monthly(loans)
    prev = previous("_count", "disbursement_month")
    return m.select(
        "disbursement_month",
        F.col("_count").alias("loans_disbursed"),
        prev.alias("prev_month_loans"),
        (F.col("_count") - prev).alias("mom_change"),
    ).orderBy("disbursement_month")


def mom_change_zero_filled(loans: DataFrame) -> DataFrame:
    """As :func:`disbursement_mom_change` with a missing previous value taken as 0."""
    m = monthly(loans)
    prev = F.coalesce(previous("_count", "disbursement_month"), F.lit(0)).cast("long")
    return m.select(
        "disbursement_month",
        F.col("_count").alias("loans_disbursed"),
        prev.alias("prev_month_loans"),
        (F.col("_count") - prev).alias("mom_change"),
    ).orderBy("disbursement_month")


def disbursement_mom_pct(loans: DataFrame) -> DataFrame:
    m = monthly(loans)
    prev = previous("_count", "disbursement_month")
    return m.select(
        "disbursement_month",
        F.col("_count").alias("loans_disbursed"),
        prev.alias("prev_month_loans"),
        pct_change("_count", prev).alias("mom_change_pct"),
    ).orderBy("disbursement_month")


def disbursement_lag_two(loans: DataFrame) -> DataFrame:
    m = monthly(loans)
    back = previous("_count", "disbursement_month", 2)
    return m.select(
        "disbursement_month",
        F.col("_count").alias("loans_disbursed"),
        back.alias("two_back_loans"),
        (F.col("_count") - back).alias("change_vs_two_back"),
    ).orderBy("disbursement_month")


def next_month_disbursements(loans: DataFrame) -> DataFrame:
    m = monthly(loans)
    nxt = following("_count", "disbursement_month")
    return m.select(
        "disbursement_month",
        F.col("_count").alias("loans_disbursed"),
        nxt.alias("next_month_loans"),
        (nxt - F.col("_count")).alias("change_to_next"),
    ).orderBy("disbursement_month")


def remaining_loan_total(loans: DataFrame) -> DataFrame:
    m = monthly(loans)
    return m.select(
        "disbursement_month",
        F.col("_amount").alias("monthly_amount"),
        remaining_sum("_amount", "disbursement_month").cast("long").alias("remaining_total"),
    ).orderBy("disbursement_month")


def monthly_scorecard(loans: DataFrame, top: int = 5) -> DataFrame:
    """Volume, volume rank, running total, previous month, growth and a highlight."""
    m = monthly(loans, "month")
    prev = previous("_count", "month")
    # One row per month: ranking the months in one window is small by construction.
    rank = F.row_number().over(Window.orderBy(F.desc("_count"), F.asc("month"))).cast("long")
    out = m.select(
        "month",
        F.col("_count").alias("loans_disbursed"),
        rank.alias("volume_rank"),
        running_sum("_count", "month").cast("long").alias("cumulative_loans"),
        prev.alias("prev_month_loans"),
        pct_change("_count", prev).alias("mom_growth_pct"),
    )
    return out.withColumn(
        "highlight", F.when(F.col("volume_rank") <= top, F.lit(f"Top {top}")).otherwise(F.lit(""))
    ).orderBy("month")


def months_above_average(loans: DataFrame) -> DataFrame:
    """Months whose loan count is strictly above the mean over months with loans."""
    m = monthly(loans)
    months = total(F.lit(1))
    return (
        m.select(
            "disbursement_month", F.col("_count").alias("loan_count"), months.alias("_m"), total("_count").alias("_t")
        )
        .where(F.col("loan_count") * F.col("_m") > F.col("_t"))
        .select("disbursement_month", "loan_count")
        .orderBy("disbursement_month")
    )


def worst_default_months(loans: DataFrame, n: int = 10) -> DataFrame:
    m = monthly(loans).select(
        "disbursement_month",
        F.col("_count").alias("loans_disbursed"),
        F.col("_defaulted").alias("defaulted_loans"),
        pct("_defaulted", "_count").alias("default_rate_pct"),
    )
    kept = top_k(m, n, [F.desc("default_rate_pct"), F.asc("disbursement_month")], "rank_by_default_rate")
    return kept.orderBy("rank_by_default_rate")


def fastest_growth_months(loans: DataFrame, n: int = 10) -> DataFrame:
    m = monthly(loans, "month")
    prev = previous("_count", "month")
    series = m.select(
        "month",
        F.col("_count").alias("count"),
        F.col("_amount").alias("total"),
        prev.alias("prev_count"),
        running_sum("_amount", "month").cast("long").alias("cumulative_total"),
    )
    change = F.col("count") - F.col("prev_count")
    kept = top_k(series, n, [change.desc_nulls_last(), F.asc("month")], "rank")
    return kept.orderBy("rank")


def daily_cumulative_total(loans: DataFrame) -> DataFrame:
    g = loans.groupBy(iso_date("disbursement_date").alias("disbursement_date")).agg(
        F.sum("loan_amount").cast("long").alias("period_total")
    )
    return g.select(
        "disbursement_date",
        "period_total",
        running_sum("period_total", "disbursement_date").cast("long").alias("cumulative_total"),
    ).orderBy("disbursement_date")


def best_worst_months(loans: DataFrame) -> DataFrame:
    """Per loan type, the months with the largest and smallest amount disbursed."""
    g = loans.groupBy("loan_type", text_month("disbursement_date").alias("m")).agg(
        F.sum("loan_amount").cast("long").alias("a")
    )
    # Per-type aggregate over month rows: ties go to the earlier month.
    best = F.max(F.struct(F.col("a"), F.negative(F.unix_date(F.to_date(F.concat("m", F.lit("-01"))))).alias("k"), F.col("m")))
    worst = F.min(F.struct(F.col("a"), F.unix_date(F.to_date(F.concat("m", F.lit("-01")))).alias("k"), F.col("m")))
    return g.groupBy("loan_type").agg(best.alias("_b"), worst.alias("_w")).select(
        "loan_type",
        F.col("_b.m").alias("best_month"),
        F.col("_b.a").alias("best_amount"),
        F.col("_w.m").alias("worst_month"),
        F.col("_w.a").alias("worst_amount"),
    )


def threshold_crossing(loans: DataFrame, threshold: int = 100_000_000) -> DataFrame:
    """The first month whose running amount disbursed reaches ``threshold``."""
    m = monthly(loans, "crossing_month").select(
        "crossing_month",
        F.col("_amount").alias("monthly_total"),
        running_sum("_amount", "crossing_month").cast("long").alias("cumulative_total"),
    )
    return top_k(m.where(F.col("cumulative_total") >= threshold), 1, [F.asc("crossing_month")])


def year_to_date(loans: DataFrame, target: int | None = None) -> DataFrame:
    """Amount per month and year to date, against an optional annual target."""
    m = monthly(loans).withColumn("year", F.substring("disbursement_month", 1, 4).cast("long"))
    ytd = running_sum("_amount", "disbursement_month", by=["year"]).cast("long")
    out = m.select("disbursement_month", "year", F.col("_amount").alias("monthly_amount"), ytd.alias("ytd_amount"))
    tgt = round_ratio(F.col("ytd_amount") * F.lit(100), F.lit(target), 2) if target else F.lit(None).cast("double")
    return out.withColumn("target_pct", tgt).orderBy("disbursement_month")


# Jobs over a book folder -------------------------------------------------------------


def _lc(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    b = TutorialBook(spark, folder)
    return b.loans(), b.customers()


def loan_sample(spark, folder):
    return sample(TutorialBook(spark, folder).loans())


def defaulted_loan_sample(spark, folder):
    return defaulted_sample(TutorialBook(spark, folder).loans())


def status_summary_job(spark, folder):
    return status_summary(TutorialBook(spark, folder).loans())


def avg_loan_by_status_job(spark, folder):
    return avg_loan_by_status(TutorialBook(spark, folder).loans())


def largest_defaults_job(spark, folder):
    return largest_defaults(*_lc(spark, folder))


def defaulted_loans_with_names_job(spark, folder):
    return defaulted_loans_with_names(*_lc(spark, folder))


def loans_by_employment_job(spark, folder):
    return loans_by_employment(*_lc(spark, folder))


def customers_above_average_job(spark, folder, n: int = 20):
    return customers_above_average(*_lc(spark, folder), n)


def defaulters_above_average_job(spark, folder, n: int = 10):
    return defaulters_above_average(*_lc(spark, folder), n)


def customer_ranking_job(spark, folder, n: int = 15):
    return customer_ranking(*_lc(spark, folder), n)


def top_customers_by_employment_job(spark, folder, n: int = 3):
    return top_customers_by_employment(*_lc(spark, folder), n)


def customer_amount_ranks_job(spark, folder):
    return customer_amount_ranks(*_lc(spark, folder))


def customer_amount_quartiles_job(spark, folder):
    return customer_amount_quartiles(*_lc(spark, folder))


def customers_over_threshold_job(spark, folder, threshold: int = 100_000):
    return customers_over_threshold(TutorialBook(spark, folder).loans(), threshold)


def first_last_loan_job(spark, folder):
    return first_last_loan(TutorialBook(spark, folder).loans())


def top_defaulters_by_state_job(spark, folder):
    b = TutorialBook(spark, folder)
    return top_defaulters_by_state(b.loans(), b.customers(), b.cities(), b.states())


def top_customers_by_state_job(spark, folder):
    b = TutorialBook(spark, folder)
    return top_customers_by_state(b.loans(), b.customers(), b.cities(), b.states())


def top_loans_by_segment_job(spark, folder, n: int = 3):
    return top_loans_by_segment(*_lc(spark, folder), n)


def _series(fn):
    """A job over a folder's loans that takes the report's own parameters by name."""

    def job(spark: SparkSession, folder: str, **parameters) -> DataFrame:
        return fn(TutorialBook(spark, folder).loans(), **parameters)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


cumulative_defaults_job = _series(cumulative_defaults)
cumulative_loan_count_job = _series(cumulative_loan_count)
disbursement_mom_change_job = _series(disbursement_mom_change)
mom_change_zero_filled_job = _series(mom_change_zero_filled)
disbursement_mom_pct_job = _series(disbursement_mom_pct)
disbursement_lag_two_job = _series(disbursement_lag_two)
next_month_disbursements_job = _series(next_month_disbursements)
remaining_loan_total_job = _series(remaining_loan_total)
monthly_scorecard_job = _series(monthly_scorecard)
months_above_average_job = _series(months_above_average)
worst_default_months_job = _series(worst_default_months)
fastest_growth_months_job = _series(fastest_growth_months)
daily_cumulative_total_job = _series(daily_cumulative_total)
best_worst_months_job = _series(best_worst_months)
threshold_crossing_job = _series(threshold_crossing)
year_to_date_job = _series(year_to_date)
