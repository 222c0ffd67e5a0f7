"""One small question per building block, asked of the whole investigation book.

Each job answers a plain business question with exactly one kind of
operation (a semi join, a conditional count, a ranked window...), so a user
can find a worked, tested example of every operation the reports are built
from.  All of them read the delivered tables through :class:`Book`, which
collapses re-delivered copies, and use the same column helpers as the
reports: exact two-place money sums, integer-exact rounding, and size-checked
broadcasts of dimension tables.

How they scale: aggregates run partial-then-final; per-month and per-year
windows run on one row per period; rankings over entities use the
distributed numbering of :mod:`loanlens.operators.ranking`; only the
dimension tables are broadcast, and only after a row-count check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import draws
from loanlens.functions.bands import AGE, CREDIT_SCORE, band, band_order
from loanlens.functions.columns import (
    MONEY,
    count_where,
    crores,
    iso_date,
    lakhs,
    money,
    month_key,
    pct,
    pct_change,
    round_ratio,
    sum_money_where,
)
from loanlens.operators.periods import following, previous, remaining_sum, running_sum, total
from loanlens.operators.ranking import equal_count_bucket, global_rank, top_k, top_n_per_group
from loanlens.operators.statistics import fetch_one
from loanlens.sources import catalog
from loanlens.sources.book import Book
from loanlens.sources.tables import INVESTIGATION_TABLES, read_table

# Loan statuses of the investigation book, in reporting order.
STATUSES = ("Active", "Closed", "Overdue", "Defaulted")


def _defaulted() -> Column:
    return F.col("loan_status") == "Defaulted"


def _dim(b: Book, name: str, *columns: str) -> DataFrame:
    return b.raw(name).select(*columns)


# Scans, sources and sinks ------------------------------------------------------------


def distinct_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Every loan once, all columns, with re-delivered copies collapsed."""
    return Book(spark, folder).loans()


def loans_by_status_class(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per status with its class from a lookup built from literal rows.

    A status missing from the lookup keeps a NULL class rather than
    disappearing (left join).
    """
    # Status -> class of credit quality.
    classes = spark.createDataFrame(
        [("Active", "performing"), ("Closed", "repaid"), ("Overdue", "at risk"), ("Defaulted", "lost")],
        "loan_status string, status_class string",
    )
    counts = Book(spark, folder).loans("loan_status").groupBy("loan_status").agg(F.count(F.lit(1)).alias("loans"))
    return counts.join(F.broadcast(classes), "loan_status", "left").select("loan_status", "status_class", "loans")


def defaults_by_region_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Defaults per region, written as SQL over temporary views of the book."""
    b = Book(spark, folder)
    catalog.register_views(
        {
            "basics_loans": b.loans("customer_id", "loan_status"),
            "basics_customers": b.customers("city_id"),
            "basics_cities": _dim(b, "dim_city", "city_id", "state_id"),
            "basics_states": _dim(b, "dim_state", "state_id", "region"),
        }
    )
    return spark.sql(
        """
        SELECT s.region, COUNT(*) AS loans,
               COUNT_IF(l.loan_status = 'Defaulted') AS defaulted
        FROM basics_loans l
        JOIN basics_customers c ON l.customer_id = c.customer_id
        JOIN basics_cities ci ON c.city_id = ci.city_id
        JOIN basics_states s ON ci.state_id = s.state_id
        GROUP BY s.region
        """
    )


def _columns_and_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(",".join(df.columns)).alias("column_names"), "row_count"
    )


def table_columns_and_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each investigation table as stored: its column names and row count."""
    frames = [_columns_and_rows(read_table(spark, folder, name), name) for name in INVESTIGATION_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Projections, filters and subqueries -------------------------------------------------


def loan_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan's yearly interest and term in days, derived next to its stored columns."""
    return Book(spark, folder).loans(
        "loan_amount", "interest_rate", "disbursement_date", "maturity_date"
    ).select(
        "loan_id",
        "loan_amount",
        "interest_rate",
        (F.col("loan_amount") * F.col("interest_rate") / 100).alias("annual_interest"),
        F.datediff("maturity_date", "disbursement_date").alias("term_days"),
    )


def defaulted_international_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Defaulted loans of the international programme (two equality tests)."""
    return (
        Book(spark, folder)
        .loans("customer_id", "loan_amount", "loan_status", "program_type")
        .where(_defaulted() & (F.col("program_type") == "International"))
        .select("loan_id", "customer_id", "loan_amount")
    )


def mid_size_loans_2023(spark: SparkSession, folder: str) -> DataFrame:
    """Loans of 3 to 6 lakh (inclusive) disbursed in calendar 2023 (half-open)."""
    return (
        Book(spark, folder)
        .loans("loan_amount", "disbursement_date")
        .where(
            F.col("loan_amount").between(300000, 600000)
            & (F.col("disbursement_date") >= F.lit(dt.date(2023, 1, 1)))
            & (F.col("disbursement_date") < F.lit(dt.date(2024, 1, 1)))
        )
        .select("loan_id", "loan_amount", "disbursement_date")
    )


def customers_missing_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with an income on file but no employment type."""
    return (
        Book(spark, folder)
        .customers("employment_type", "annual_income", "customer_since")
        .where(F.col("employment_type").isNull() & F.col("annual_income").isNotNull())
        .select("customer_id", "customer_since", "annual_income")
    )


def at_risk_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose status is one of the at-risk statuses."""
    return (
        Book(spark, folder)
        .loans("customer_id", "loan_amount", "loan_status")
        .where(F.col("loan_status").isin("Defaulted", "Overdue"))
        .select("loan_id", "customer_id", "loan_status", "loan_amount")
    )


def borrowers_by_credit_band(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers per credit-score band, bands in ladder order."""
    people = Book(spark, folder).customers("cibil_score").withColumn("score_band", band("cibil_score", CREDIT_SCORE))
    return (
        people.groupBy("score_band")
        .agg(F.count(F.lit(1)).alias("borrowers"))
        .orderBy(band_order("score_band", CREDIT_SCORE))
    )


def institutions_with_valid_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions with an impossible placement rate (over 100%) blanked to NULL."""
    inst = read_table(spark, folder, "institutions")
    rate = F.col("placement_rate")
    return inst.withColumn("placement_rate", F.when(rate > 100, F.lit(None).cast("double")).otherwise(rate)).select(
        "institution_id", "institution_name", "institution_type", "placement_rate"
    )


def brackets_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Income brackets whose borrowers borrow more, on average, than all borrowers.

    A chain of steps: per-borrower totals, per-bracket totals, book-wide
    totals over the bracket rows, and the comparison, made exactly as
    cross-products of integers and two-place decimals.
    """
    b = Book(spark, folder)
    per_borrower = b.loans("customer_id", "loan_amount").groupBy("customer_id").agg(
        F.sum(money("loan_amount")).alias("borrowed")
    )
    with_bracket = per_borrower.join(b.customers("income_bracket"), "customer_id")
    per_bracket = with_bracket.groupBy("income_bracket").agg(
        F.count(F.lit(1)).alias("borrowers"), F.sum("borrowed").alias("total_borrowed")
    )
    # One row per bracket, so the book-wide totals are a window over a few rows.
    with_book = per_bracket.withColumns({"_n": total("borrowers"), "_s": total("total_borrowed")})
    return with_book.where(
        F.col("total_borrowed").cast("decimal(38,2)") * F.col("_n") > F.col("_s").cast("decimal(38,2)") * F.col("borrowers")
    ).select("income_bracket", "borrowers", F.col("total_borrowed").cast(MONEY).alias("total_borrowed"))


def loans_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Loans strictly larger than the average loan (uncorrelated scalar subquery)."""
    loans = Book(spark, folder).loans("customer_id", "loan_amount")
    s, n = fetch_one(loans.agg(F.sum(money("loan_amount")), F.count(F.lit(1))))
    return loans.where(money("loan_amount").cast("decimal(38,2)") * F.lit(n) > F.lit(s)).select(
        "loan_id", "customer_id", "loan_amount"
    )


def status_share_of_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per status and their percentage of all loans.

    The denominator is the total over the grouped rows (one per status), so
    the loans are read once rather than once more for a separate count.
    """
    per = Book(spark, folder).loans("loan_status").groupBy("loan_status").agg(F.count(F.lit(1)).alias("loans"))
    return per.select("loan_status", "loans", pct("loans", total("loans")).alias("share_pct"))


def repeat_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with two or more loans (a filter on an aggregate)."""
    return (
        Book(spark, folder)
        .loans("customer_id", "loan_amount")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(money("loan_amount")).alias("total_borrowed"))
        .where(F.col("loans") >= 2)
    )


# Joins ---------------------------------------------------------------------------------


def loans_with_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan with its borrower's name and income bracket; orphan loans drop."""
    b = Book(spark, folder)
    return b.loans("customer_id", "loan_amount").join(b.customers("full_name", "income_bracket"), "customer_id").select(
        "loan_id", "customer_id", "full_name", "income_bracket", "loan_amount"
    )


def loans_by_institution_type(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and value in crores per institution type (dimension join)."""
    b = Book(spark, folder)
    return (
        b.loans("institution_id", "loan_amount")
        .join(_dim(b, "institutions", "institution_id", "institution_type"), "institution_id")
        .groupBy("institution_type")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(money("loan_amount")).alias("_v"))
        .select("institution_type", "loans", crores("_v").alias("amount_cr"))
    )


def loans_by_region_and_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, borrowers and value per region and city tier (loans, borrowers, cities, states)."""
    b = Book(spark, folder)
    return (
        b.loans("customer_id", "loan_amount")
        .join(b.customers("city_id"), "customer_id")
        .join(_dim(b, "dim_city", "city_id", "state_id", "tier_classification"), "city_id")
        .join(_dim(b, "dim_state", "state_id", "region"), "state_id")
        .groupBy("region", "tier_classification")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_distinct("customer_id").alias("borrowers"),
            F.sum(money("loan_amount")).alias("_v"),
        )
        .select("region", "tier_classification", "loans", "borrowers", crores("_v").alias("amount_cr"))
    )


def borrowers_with_default(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with at least one defaulted loan, each listed once (semi join)."""
    b = Book(spark, folder)
    defaults = b.loans("customer_id", "loan_status").where(_defaulted()).select("customer_id")
    return b.customers("full_name", "cibil_score").join(defaults, "customer_id", "left_semi")


# Aggregations --------------------------------------------------------------------------


def loan_book_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row for the whole book: counts, exact value and disbursement span."""
    return Book(spark, folder).loans("customer_id", "institution_id", "loan_amount", "disbursement_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("customer_id").alias("borrowers"),
        F.count_distinct("institution_id").alias("institutions"),
        F.sum(money("loan_amount")).alias("total_amount"),
        F.min("disbursement_date").alias("first_disbursement"),
        F.max("disbursement_date").alias("last_disbursement"),
    )


def loans_by_purpose_and_program(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and exact value per purpose and programme."""
    return (
        Book(spark, folder)
        .loans("loan_purpose", "program_type", "loan_amount")
        .groupBy("loan_purpose", "program_type")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(money("loan_amount")).alias("total_amount"))
    )


def loans_by_term_years(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per whole years between disbursement and maturity (grouped by an expression)."""
    years = F.floor(F.datediff("maturity_date", "disbursement_date") / 365).alias("term_years")
    return (
        Book(spark, folder)
        .loans("disbursement_date", "maturity_date")
        .groupBy(years)
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def default_dates_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per status, and how many carry a default date (a count that skips NULLs)."""
    return (
        Book(spark, folder)
        .loans("loan_status", "default_date")
        .groupBy("loan_status")
        .agg(F.count(F.lit(1)).alias("loans"), F.count("default_date").alias("with_default_date"))
    )


def amount_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total, mean amount and mean interest rate per loan purpose."""
    return (
        Book(spark, folder)
        .loans("loan_purpose", "loan_amount", "interest_rate")
        .groupBy("loan_purpose")
        .agg(
            F.sum(money("loan_amount")).alias("total_amount"),
            F.avg("loan_amount").alias("avg_amount"),
            F.avg("interest_rate").alias("avg_interest_rate"),
        )
    )


def amount_range_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest loan and first and last disbursement per status."""
    return (
        Book(spark, folder)
        .loans("loan_status", "loan_amount", "disbursement_date")
        .groupBy("loan_status")
        .agg(
            F.min("loan_amount").alias("smallest"),
            F.max("loan_amount").alias("largest"),
            F.min("disbursement_date").alias("first_disbursement"),
            F.max("disbursement_date").alias("last_disbursement"),
        )
    )


def reach_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct borrowers and institutions reached by each loan purpose."""
    return (
        Book(spark, folder)
        .loans("loan_purpose", "customer_id", "institution_id")
        .groupBy("loan_purpose")
        .agg(F.count_distinct("customer_id").alias("borrowers"), F.count_distinct("institution_id").alias("institutions"))
    )


def defaulting_borrowers_by_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Per institution: distinct borrowers, and distinct borrowers with a default."""
    return (
        Book(spark, folder)
        .loans("institution_id", "customer_id", "loan_status")
        .groupBy("institution_id")
        .agg(
            F.count_distinct("customer_id").alias("borrowers"),
            F.count_distinct(F.when(_defaulted(), F.col("customer_id"))).alias("defaulting_borrowers"),
        )
    )


def status_counts_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """A status pivot: loans of each status per programme, 0 where none."""
    st = F.col("loan_status")
    return (
        Book(spark, folder)
        .loans("program_type", "loan_status")
        .groupBy("program_type")
        .agg(*[count_where(st == s).alias(s.lower()) for s in STATUSES])
    )


def at_risk_amount_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Exact defaulted and overdue value per purpose; 0 when the purpose has none."""
    st = F.col("loan_status")
    return (
        Book(spark, folder)
        .loans("loan_purpose", "loan_status", "loan_amount")
        .groupBy("loan_purpose")
        .agg(sum_money_where(st == "Defaulted").alias("defaulted_amount"), sum_money_where(st == "Overdue").alias("overdue_amount"))
    )


def default_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate (percent, two places) of loans per disbursement year."""
    return (
        Book(spark, folder)
        .loans("disbursement_date", "loan_status")
        .groupBy(F.year("disbursement_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("loans"), count_where(_defaulted()).alias("defaulted"))
        .withColumn("default_rate_pct", pct("defaulted", "loans"))
    )


# Windows -------------------------------------------------------------------------------


def _per_year(b: Book) -> DataFrame:
    return (
        b.loans("disbursement_date", "loan_amount")
        .groupBy(F.year("disbursement_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(money("loan_amount")).alias("amount"))
    )


def _per_month(loans: DataFrame, date: str = "disbursement_date") -> DataFrame:
    return loans.groupBy(month_key(date).alias("month")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(money("loan_amount")).alias("amount")
    )


def institution_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every institution numbered by its loan count, most loans first (ties by id)."""
    per = Book(spark, folder).loans("institution_id").groupBy("institution_id").agg(F.count(F.lit(1)).alias("loans"))
    return global_rank(per, [F.desc("loans"), F.asc("institution_id")], "position")


def largest_loans_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest loans of each purpose (ties by loan id)."""
    loans = Book(spark, folder).loans("loan_purpose", "loan_amount")
    return top_n_per_group(loans, ["loan_purpose"], [F.desc("loan_amount"), F.asc("loan_id")], 3).select(
        "loan_purpose", "rank", "loan_id", "loan_amount"
    )


def running_amount_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly value per programme and its running total within the programme (row frame)."""
    loans = Book(spark, folder).loans("program_type", "disbursement_date", "loan_amount")
    per = loans.groupBy("program_type", month_key("disbursement_date").alias("month")).agg(
        F.sum(money("loan_amount")).alias("amount")
    )
    return per.withColumn("running_amount", running_sum("amount", "month", ["program_type"]))


def running_loans_by_month_status(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per month and status, with loans disbursed up to and including the month.

    The running total is ordered by month only (a value range frame), so
    every status of a month shows the same total.
    """
    per = (
        Book(spark, folder)
        .loans("disbursement_date", "loan_status")
        .groupBy(month_key("disbursement_date").alias("month"), "loan_status")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    # One row per (month, status): a few hundred rows whatever the book size.
    w = Window.orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("running_loans", F.sum("loans").over(w))


def purpose_share_of_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each purpose's exact value and its percentage of the whole book's value."""
    per = Book(spark, folder).loans("loan_purpose", "loan_amount").groupBy("loan_purpose").agg(
        F.sum(money("loan_amount")).alias("amount")
    )
    return per.withColumn("share_pct", round_ratio(F.col("amount") * 100, total("amount"), 2, numerator_places=2))


def yearly_loan_change(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per disbursement year, the previous listed year's count and the change."""
    per = _per_year(Book(spark, folder)).select("year", "loans")
    return per.withColumn("previous_loans", previous("loans", "year")).withColumn(
        "change", F.col("loans") - F.col("previous_loans")
    )


def monthly_defaults_lag_two(spark: SparkSession, folder: str) -> DataFrame:
    """Defaults per month of default against two listed months earlier."""
    per = (
        Book(spark, folder)
        .loans("default_date", "loan_status")
        .where(_defaulted() & F.col("default_date").isNotNull())
        .groupBy(month_key("default_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("defaults"))
    )
    return per.withColumn("defaults_two_months_earlier", previous("defaults", "month", 2))


def remaining_amount_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Value disbursed per year and from that year to the end of the data."""
    per = _per_year(Book(spark, folder)).select("year", "amount")
    return per.withColumn("remaining_amount", remaining_sum("amount", "year"))


def next_year_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per disbursement year beside the next listed year's count."""
    per = _per_year(Book(spark, folder)).select("year", "loans")
    return per.withColumn("next_year_loans", following("loans", "year"))


def institution_default_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions ranked by defaults within their type, with and without gaps after ties."""
    b = Book(spark, folder)
    per = (
        b.loans("institution_id", "loan_status")
        .groupBy("institution_id")
        .agg(count_where(_defaulted()).alias("defaults"))
        .join(_dim(b, "institutions", "institution_id", "institution_type"), "institution_id")
    )
    # One row per institution is left, so a plain window ranks them after a single shuffle.
    best_first = Window.partitionBy("institution_type").orderBy(F.desc("defaults"))
    return per.select(
        "institution_type", "institution_id", "defaults",
        F.rank().over(best_first).cast("long").alias("rank"), F.dense_rank().over(best_first).cast("long").alias("dense_rank"),
    )


def income_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers cut into five equal-count groups by income, with each group's range."""
    people = Book(spark, folder).customers("annual_income")
    ranked = global_rank(people, [F.asc("annual_income"), F.asc("customer_id")], "_r")
    # Counted from the ranking's checkpoint, not by reading the customers again.
    (n,) = fetch_one(ranked.agg(F.count(F.lit(1))))
    return (
        ranked.withColumn("quintile", equal_count_bucket("_r", n, 5))
        .groupBy("quintile")
        .agg(
            F.count(F.lit(1)).alias("borrowers"),
            F.min("annual_income").alias("min_income"),
            F.max("annual_income").alias("max_income"),
        )
    )


def first_last_loan_by_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Each institution's first and latest loan by disbursement date (ties by loan id)."""
    order = F.struct("disbursement_date", "loan_id")
    return (
        Book(spark, folder)
        .loans("institution_id", "disbursement_date")
        .groupBy("institution_id")
        .agg(
            F.min_by("loan_id", order).alias("first_loan_id"),
            F.max_by("loan_id", order).alias("last_loan_id"),
            F.count(F.lit(1)).alias("loans"),
        )
    )


# Sorts and limits ----------------------------------------------------------------------


def institutions_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions from the highest placement rate down (ties by id)."""
    return (
        read_table(spark, folder, "institutions")
        .select("institution_id", "institution_name", "placement_rate")
        .orderBy(F.desc("placement_rate"), F.asc("institution_id"))
    )


def borrowers_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers per age band, listed youngest band first."""
    people = Book(spark, folder).customers("age").withColumn("age_band", band("age", AGE))
    return (
        people.groupBy("age_band")
        .agg(F.count(F.lit(1)).alias("borrowers"))
        .orderBy(band_order("age_band", AGE))
    )


def overdue_loan_sample(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` overdue loans, for a first look; which ones is not promised."""
    return (
        Book(spark, folder)
        .loans("customer_id", "loan_amount", "loan_status")
        .where(F.col("loan_status") == "Overdue")
        .select("loan_id", "customer_id", "loan_amount")
        .limit(n)
    )


def highest_rate_loans(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` loans with the highest interest rate (ties by loan id)."""
    loans = Book(spark, folder).loans("interest_rate", "loan_amount")
    return top_k(loans, k, [F.desc("interest_rate"), F.asc("loan_id")]).select(
        "loan_id", "interest_rate", "loan_amount"
    )


# Set operations ------------------------------------------------------------------------


def monthly_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Disbursements and defaults per month as one long table (a bag union)."""
    loans = Book(spark, folder).loans("disbursement_date", "default_date", "loan_status", "loan_amount")
    out = _per_month(loans).select("month", F.lit("disbursed").alias("event"), "loans", "amount")
    gone = _per_month(loans.where(_defaulted() & F.col("default_date").isNotNull()), "default_date")
    return out.unionByName(gone.select("month", F.lit("defaulted").alias("event"), "loans", "amount"))


# Scalar functions ----------------------------------------------------------------------


def loan_interest_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Simple interest over each loan's term: amount x rate / 100 x days / 365."""
    days = F.datediff("maturity_date", "disbursement_date")
    return Book(spark, folder).loans("loan_amount", "interest_rate", "disbursement_date", "maturity_date").select(
        "loan_id",
        days.alias("term_days"),
        (F.col("loan_amount") * F.col("interest_rate") / 100 * days / 365).alias("interest_estimate"),
        (-F.col("loan_amount")).alias("outflow"),
    )


def average_rate_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Mean interest rate per programme, rounded to two places, halves away from zero."""
    return (
        Book(spark, folder)
        .loans("program_type", "interest_rate")
        .groupBy("program_type")
        .agg(F.sum(money("interest_rate")).alias("_s"), F.count(F.lit(1)).alias("loans"))
        .select("program_type", "loans", round_ratio("_s", "loans", 2, numerator_places=2).alias("avg_interest_rate"))
    )


def value_by_status_units(spark: SparkSession, folder: str) -> DataFrame:
    """Value per status in lakhs and in crores."""
    return (
        Book(spark, folder)
        .loans("loan_status", "loan_amount")
        .groupBy("loan_status")
        .agg(F.sum(money("loan_amount")).alias("_v"))
        .select("loan_status", lakhs("_v").alias("amount_lakh"), crores("_v").alias("amount_cr"))
    )


def yearly_loan_pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per year and the percentage change from the previous listed year."""
    per = _per_year(Book(spark, folder)).select("year", "loans")
    prev = previous("loans", "year")
    return per.withColumn("pct_change", pct_change(F.col("loans"), prev))


def monthly_defaults_zero_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Defaults per month of default; a missing previous month counts as zero."""
    per = (
        Book(spark, folder)
        .loans("default_date", "loan_status")
        .where(_defaulted() & F.col("default_date").isNotNull())
        .groupBy(month_key("default_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("defaults"))
    )
    prev = F.coalesce(previous("defaults", "month"), F.lit(0).cast("long"))
    return per.withColumn("previous_defaults", prev).withColumn("change", F.col("defaults") - F.col("previous_defaults"))


def loans_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and exact value per disbursement month (yyyy-MM)."""
    return _per_month(Book(spark, folder).loans("disbursement_date", "loan_amount"))


def days_to_default_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Per purpose: dated defaults and the mean days from disbursement to default."""
    return (
        Book(spark, folder)
        .loans("loan_purpose", "loan_status", "disbursement_date", "default_date")
        .where(_defaulted() & F.col("default_date").isNotNull())
        .groupBy("loan_purpose")
        .agg(
            F.count(F.lit(1)).alias("defaults"),
            F.avg(F.datediff("default_date", "disbursement_date")).alias("avg_days_to_default"),
        )
    )


def borrowers_by_joining_year(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers per calendar year in which they became customers."""
    return (
        Book(spark, folder)
        .customers("customer_since")
        .groupBy(F.year("customer_since").alias("year"))
        .agg(F.count(F.lit(1)).alias("borrowers"))
    )


def early_defaults(spark: SparkSession, folder: str, days: int = 180) -> DataFrame:
    """Loans that defaulted in the ``days`` after disbursement, with the deadline date.

    A default dated before its disbursement is a fault in the data, not an early default.
    """
    loans = Book(spark, folder).loans("loan_status", "disbursement_date", "default_date")
    deadline = F.date_add("disbursement_date", days)
    return loans.where(_defaulted() & F.col("default_date").between(F.col("disbursement_date"), deadline)).select(
        "loan_id", "disbursement_date", "default_date", deadline.alias("deadline")
    )


def audit_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 20240501) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the loans for manual audit.

    Membership is a hash draw on the loan id and seed, so the same loans are
    chosen on any cluster size, partitioning or rerun.
    """
    loans = Book(spark, folder).loans("customer_id", "loan_amount", "loan_status")
    return loans.where(draws.uniform("loan_id", seed, 7) < fraction).select(
        "loan_id", "customer_id", "loan_amount", "loan_status"
    )


def loans_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and defaults per weekday of disbursement (Monday 0 ... Sunday 6)."""
    return (
        Book(spark, folder)
        .loans("disbursement_date", "loan_status")
        .groupBy(F.weekday("disbursement_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("loans"), count_where(_defaulted()).alias("defaulted"))
        .withColumn("is_saturday", F.col("weekday") == 5)
    )


def tutorial_disbursement_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Tutorial disbursement dates read from text: unreadable count and span as ISO text."""
    loans = read_table(spark, folder, "tutorial_loans").select(iso_date("disbursement_date").alias("d"))
    return loans.agg(
        F.count(F.lit(1)).alias("loans"),
        count_where(F.col("d").isNull()).alias("unreadable"),
        F.date_format(F.min("d"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("d"), "yyyy-MM-dd").alias("last_date"),
    )


def clamped_credit_scores(spark: SparkSession, folder: str, low: int = 300, high: int = 900) -> DataFrame:
    """Per income bracket: borrowers, scores outside the scale, mean score once clamped to it."""
    score = F.col("cibil_score")
    return (
        Book(spark, folder)
        .customers("income_bracket", "cibil_score")
        .groupBy("income_bracket")
        .agg(
            F.count(F.lit(1)).alias("borrowers"),
            count_where((score < low) | (score > high)).alias("out_of_range"),
            F.avg(F.least(F.greatest(score, F.lit(low)), F.lit(high))).alias("avg_clamped_score"),
        )
    )


def borrowers_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers per place, named ``city, state``."""
    b = Book(spark, folder)
    return (
        b.customers("city_id")
        .join(_dim(b, "dim_city", "city_id", "city_name", "state_id"), "city_id")
        .join(_dim(b, "dim_state", "state_id", "state_name"), "state_id")
        .groupBy(F.concat_ws(", ", "city_name", "state_name").alias("place"))
        .agg(F.count(F.lit(1)).alias("borrowers"))
    )
