"""Analyses of the investigation book: rankings, percentiles, drivers, seasonality.

Borrower-level work aggregates loans per borrower before anything else, so
a borrower with thousands of loans is collapsed map-side.  Whole-population
rankings and exact percentiles use the distributed running count
(range-partitioned sort plus per-partition offsets) instead of a window
over all rows.  Monthly analyses reduce to one row per month first.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.bands import CREDIT_SCORE, HEALTH, band, band_order
from loanlens.functions.columns import count_where, crores, money, month_key, pct, pct_change, round_ratio
from loanlens.operators.layout import dealt_by
from loanlens.operators.periods import month_index, month_of_index, month_spine, previous, running_sum, total
from loanlens.operators.ranking import global_rank
from loanlens.operators.statistics import fetch_one
from loanlens.session import ensure_checkpoint_dir
from loanlens.sources import catalog
from loanlens.sources.book import Book


def defaulted() -> Column:
    return F.col("loan_status") == "Defaulted"


def borrower_totals(loans: DataFrame) -> DataFrame:
    """Per borrower (whether or not in customers): exact total and loan count."""
    return loans.groupBy("customer_id").agg(
        F.sum(money("loan_amount")).alias("_total"), F.count(F.lit(1)).cast("long").alias("loan_count")
    )


def full_ranking(loans: DataFrame) -> DataFrame:
    """Every borrower ranked by total borrowing, 1..N, ties by lower id."""
    ranked = global_rank(borrower_totals(loans), [F.desc("_total"), F.asc("customer_id")], "rank_position")
    return ranked.select(
        "customer_id", F.col("_total").cast("double").alias("total_loan_amount"), "loan_count", "rank_position"
    )


def top_fraction(loans: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Borrowers at or above the exact (1 - fraction) percentile of totals.

    The cut interpolates linearly between the totals at positions
    floor(p) and ceil(p), p = (N - 1) * (1 - fraction), of the ascending
    order.  Those two totals are found by the distributed running count,
    never by gathering all totals in one place.
    """
    q = 1 - Fraction(str(fraction))
    totals = borrower_totals(loans).select("customer_id", F.col("_total").cast("double").alias("total_loan_amount"))
    # The ranking checkpoints the totals; the count, the two order statistics
    # and the final filter all read that snapshot, and the loans are
    # aggregated once.
    ranked = global_rank(totals, [F.asc("total_loan_amount"), F.asc("customer_id")], "_pos1")
    (n,) = fetch_one(ranked.agg(F.count(F.lit(1))))
    if n == 0:
        return ranked.where(F.lit(False)).select("customer_id", "total_loan_amount", F.lit(None).cast("double").alias("cut_value"))
    lo_pos, rem = divmod((n - 1) * q.numerator, q.denominator)
    hi_pos = lo_pos + 1 if rem > 0 else lo_pos
    lo, hi = fetch_one(
        ranked.where(F.col("_pos1").isin(lo_pos + 1, hi_pos + 1)).agg(
            F.min("total_loan_amount"), F.max("total_loan_amount")
        )
    )
    # Same operations, in the same order, as the SQL definition of the cut.
    cut = lo + (hi - lo) * (float(rem) / float(q.denominator))
    return ranked.where(F.col("total_loan_amount") >= F.lit(cut)).select(
        "customer_id", "total_loan_amount", F.lit(cut).alias("cut_value")
    )


def top_fraction_approx(loans: DataFrame, fraction: float = 0.1, accuracy: int = 10_000) -> DataFrame:
    """Borrowers at or above an approximate (1 - fraction) percentile.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so the cut costs one pass whatever the number of borrowers; its
    rank error is at most ``1 / accuracy``.  Rows and totals are exact given
    the cut.
    """
    totals = borrower_totals(loans).select("customer_id", F.col("_total").cast("double").alias("total_loan_amount"))
    (cut,) = fetch_one(totals.agg(F.percentile_approx("total_loan_amount", 1 - fraction, accuracy)))
    cut = F.lit(cut).cast("double")
    return totals.where(F.col("total_loan_amount") >= cut).select("customer_id", "total_loan_amount", cut.alias("cut_value"))


def segment_drilldown(loans: DataFrame, customers: DataFrame, cities: DataFrame, k: int = 2) -> DataFrame:
    """Borrowers in the ``k`` (income bracket, city tier) segments with the worst default rate."""
    per = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("loan_count"), count_where(defaulted()).alias("defaulted_count")
    )
    tiers = cities.select("city_id", "tier_classification")
    placed = per.join(customers.select("customer_id", "income_bracket", "city_id"), "customer_id").join(tiers, "city_id")
    seg_keys = ["income_bracket", "tier_classification"]
    segments = placed.groupBy(*seg_keys).agg(F.sum("loan_count").alias("_n"), F.sum("defaulted_count").alias("_d"))
    # One row per segment: ranking segments in one window is small by construction.
    order = Window.orderBy((F.col("_d") / F.col("_n")).desc(), *[F.asc(c) for c in seg_keys])
    worst = (
        segments.withColumn("segment_rank", F.row_number().over(order).cast("long"))
        .where(F.col("segment_rank") <= k)
        .select(*seg_keys, "segment_rank", pct("_d", "_n").alias("segment_default_rate_pct"))
    )
    # At most k rows.
    return placed.join(F.broadcast(worst), seg_keys).select(
        *seg_keys, "segment_rank", "segment_default_rate_pct", "customer_id", "loan_count", "defaulted_count"
    )


def monthly_counts(loans: DataFrame, month: str = "disbursement_month") -> DataFrame:
    return loans.groupBy(month_key("disbursement_date").alias(month)).agg(
        F.count(F.lit(1)).cast("long").alias("loans_disbursed")
    )


def rolling_average(loans: DataFrame, n: int = 3) -> DataFrame:
    """Each month against the mean of the listed months among it and the n - 1 before."""
    m = monthly_counts(loans).withColumn("_i", month_index("disbursement_month"))
    w = Window.orderBy("_i").rangeBetween(-(n - 1), 0)
    s, c = F.sum("loans_disbursed").over(w), F.count(F.lit(1)).over(w)
    framed = m.select("disbursement_month", "loans_disbursed", s.alias("_s"), c.cast("long").alias("months_in_window"))
    return framed.select(
        "disbursement_month",
        "loans_disbursed",
        "months_in_window",
        round_ratio("_s", "months_in_window").alias("rolling_avg_loans"),
        round_ratio(F.col("loans_disbursed") * F.col("months_in_window") - F.col("_s"), "months_in_window").alias(
            "gap_to_average"
        ),
    ).orderBy("disbursement_month")


def declining_months(loans: DataFrame) -> DataFrame:
    """Months with fewer loans than the previous listed month."""
    m = monthly_counts(loans)
    prev = previous("loans_disbursed", "disbursement_month")
    return (
        m.select("disbursement_month", "loans_disbursed", prev.alias("prev_month_loans"))
        .where(F.col("loans_disbursed") < F.col("prev_month_loans"))
        .withColumn("decline", F.col("prev_month_loans") - F.col("loans_disbursed"))
        .orderBy("disbursement_month")
    )


def quarter_over_quarter(loans: DataFrame) -> DataFrame:
    """Loans and crores per calendar quarter with the change on the previous listed quarter."""
    q = loans.groupBy(F.trunc("disbursement_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).cast("long").alias("loans_disbursed"), F.sum(money("loan_amount")).alias("_amount")
    )
    prev = previous("loans_disbursed", "quarter_start")
    return q.select(
        "quarter_start",
        "loans_disbursed",
        crores("_amount").alias("amount_disbursed_cr"),
        prev.alias("prev_quarter_loans"),
        pct_change("loans_disbursed", prev).alias("qoq_change_pct"),
    ).orderBy("quarter_start")


def year_over_year(loans: DataFrame) -> DataFrame:
    """Each month of a gap-free run against the same month a year earlier."""
    m = monthly_counts(loans, "month")
    spine = month_spine(m, "month")
    full = spine.join(m, "month", "left").select(
        F.col("month").alias("disbursement_month"), F.coalesce("loans_disbursed", F.lit(0)).alias("loans_disbursed")
    )
    last_year = previous("loans_disbursed", "disbursement_month", 12)
    out = full.select("disbursement_month", "loans_disbursed", last_year.alias("same_month_last_year"))
    return out.withColumn(
        "yoy_change_pct", pct_change("loans_disbursed", "same_month_last_year")
    ).orderBy("disbursement_month")


def seasonal_index(loans: DataFrame) -> DataFrame:
    """Mean loans of each calendar month over the mean of all year-months."""
    ym = loans.groupBy(F.year("disbursement_date").alias("_y"), F.month("disbursement_date").alias("_m")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    per = ym.groupBy(F.col("_m").cast("long").alias("calendar_month")).agg(
        F.count(F.lit(1)).cast("long").alias("years_observed"), F.sum("_c").alias("_s")
    )
    all_months, all_loans = total("years_observed"), total("_s")
    return per.select(
        "calendar_month",
        "years_observed",
        round_ratio("_s", "years_observed").alias("avg_monthly_loans"),
        round_ratio(F.col("_s") * all_months, F.col("years_observed") * all_loans, 4).alias("seasonal_index"),
    ).orderBy("calendar_month")


def trend_forecast(loans: DataFrame, horizon: int = 6) -> DataFrame:
    """Least-squares line of monthly loans on calendar month, extended ``horizon`` months.

    The sums behind the line are exact integers; slope and intercept are
    each one division of two exact integers.
    """
    m = monthly_counts(loans).withColumn("_i", month_index("disbursement_month"))
    t = F.col("_i") - F.min("_i").over(Window.partitionBy())
    y = F.col("loans_disbursed")
    pts = m.select(t.alias("t"), y.alias("y"), F.col("_i"))
    wide = "decimal(38,0)"
    s = pts.agg(
        F.count(F.lit(1)).cast(wide).alias("n"),
        F.sum("t").cast(wide).alias("st"),
        F.sum("y").cast(wide).alias("sy"),
        F.sum(F.col("t") * F.col("t")).cast(wide).alias("stt"),
        F.sum(F.col("t") * F.col("y")).cast(wide).alias("sty"),
        F.max("t").alias("last_t"),
        F.min("_i").alias("first_i"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")).cast("double") / den.cast("double"))
    intercept = F.when(
        den != 0, (F.col("sy") * F.col("stt") - F.col("st") * F.col("sty")).cast("double") / den.cast("double")
    )
    line = s.where(F.col("n") > 0).select(slope.alias("slope"), intercept.alias("intercept"), "last_t", "first_i")
    ahead = line.select(
        "*", F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("month_index")
    )
    return ahead.select(
        month_of_index(F.col("first_i") + F.col("month_index")).alias("forecast_month"),
        F.col("month_index").cast("long").alias("month_index"),
        (F.col("intercept") + F.col("slope") * F.col("month_index")).alias("forecast_loans"),
        "slope",
        "intercept",
    ).orderBy("month_index")


def segment_trend_forecast(loans: DataFrame, by: str = "loan_purpose", horizon: int = 6) -> DataFrame:
    """The straight-line trend of monthly loans of each value of ``by``, extended ``horizon`` months.

    A segment has a count, perhaps 0, in every month in which the book has
    loans, so the segments' forecasts add up to the book's.  Months without
    loans of a segment add nothing to its sums and need no rows.
    """
    ensure_checkpoint_dir(loans.sparkSession)
    month = month_index(month_key("disbursement_date"))
    counts = loans.where(F.col("disbursement_date").isNotNull()).groupBy(F.col(by).alias("_s"), month.alias("_i")).agg(F.count(F.lit(1)).alias("_y"))
    counts = counts.checkpoint()
    # One number per calendar month of the book.
    (months,) = fetch_one(counts.agg(F.sort_array(F.collect_set("_i"))))
    first, last = (months[0], months[-1]) if months else (0, 0)
    n, st, stt = len(months), sum(m - first for m in months), sum((m - first) ** 2 for m in months)
    den = n * stt - st * st

    def exact(number: int) -> Column:
        return F.lit(Decimal(number)).cast("decimal(18,0)")

    sums = counts.groupBy("_s").agg(
        F.sum("_y").cast("decimal(18,0)").alias("sy"), F.sum(F.col("_y") * (F.col("_i") - first)).cast("decimal(18,0)").alias("sty")
    )
    slope = (exact(n) * F.col("sty") - exact(st) * F.col("sy")).cast("double")
    intercept = (exact(stt) * F.col("sy") - exact(st) * F.col("sty")).cast("double")
    known = F.lit(den != 0)
    lines = sums.select(
        F.col("_s").cast("string").alias("segment"),
        F.when(known, slope / float(den or 1)).alias("slope"),
        F.when(known, intercept / float(den or 1)).alias("intercept"),
        F.explode(F.array(*(F.lit(last - first + k).cast("long") for k in range(1, horizon + 1)))).alias("month_index"),
    )
    return lines.select(
        "segment",
        month_of_index(F.col("month_index") + first).alias("forecast_month"),
        "month_index",
        (F.col("intercept") + F.col("slope") * F.col("month_index")).alias("forecast_loans"),
        "slope",
        "intercept",
    ).orderBy("segment", "month_index")


CUBE = ("cohort_month", "region", "institution_type", "income_bracket")
DASHBOARD_SCHEMA = "risk_dashboard"


def risk_dashboard_cube(
    loans: DataFrame, customers: DataFrame, cities: DataFrame, states: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Loans, borrowers, value and default rate by month, region, institution type and income, with all subtotals.

    A dimension summed over holds 'All'.  A borrower has one region and one
    bracket, so subtotals over these add up borrowers.  Only months and
    institution types can count a borrower twice: each borrower's rows are
    marked where a month, a type, or the borrower comes first, and the marks
    add up to distinct borrowers.  So subtotals are made from the few cells
    alone, never per borrower.
    """
    places = cities.select("city_id", "state_id").join(states.select("state_id", "region"), "state_id")
    people = customers.select("customer_id", "city_id", "income_bracket").join(places, "city_id")
    sold = loans.join(institutions.select("institution_id", "institution_type"), "institution_id")
    per = sold.groupBy("customer_id", month_key("disbursement_date").alias("cohort_month"), "institution_type").agg(
        F.count(F.lit(1)).alias("total_loans"), F.sum(money("loan_amount")).alias("_v"), count_where(defaulted()).alias("defaulted_loans")
    )

    def first(within: list[str], order: list[str]) -> Column:
        return (F.row_number().over(Window.partitionBy("customer_id", *within).orderBy(*order)) == 1).cast("long")

    month, kind = ["cohort_month"], ["institution_type"]
    marked = per.withColumn("_in_month", first(month, kind)).withColumn("_in_all", first([], month + kind)).withColumn("_in_type", first(kind, month))
    sums = [F.sum(c).alias(c) for c in ("total_loans", "_v", "defaulted_loans")]
    marks = [F.sum(c).alias(c) for c in ("_in_month", "_in_type", "_in_all")]
    cells = marked.join(people, "customer_id").groupBy(*CUBE).agg(*sums, F.count(F.lit(1)).alias("total_borrowers"), *marks)
    cells = _with_subtotals(cells, "cohort_month", "institution_type", ("total_borrowers", "_in_month", "_in_type", "_in_all"))
    cube = _with_subtotals(cells, "region", "income_bracket", ("total_borrowers",) * 4).groupBy(*CUBE).agg(
        *sums, F.sum("total_borrowers").alias("total_borrowers")
    )
    return cube.select(
        *CUBE, "total_loans", "total_borrowers", crores("_v").alias("total_value_cr"), "defaulted_loans",
        pct("defaulted_loans", "total_loans").alias("default_rate_pct"),
    )


def _with_subtotals(cells: DataFrame, a: str, b: str, borrowers: tuple[str, ...]) -> DataFrame:
    """Each row four times: as it is, and with 'All' in place of ``b``, of ``a``, and of both.

    ``borrowers`` names the column that counts borrowers in each of the four.
    """
    whole = F.lit("All")
    kinds = zip([(F.col(a), F.col(b)), (F.col(a), whole), (whole, F.col(b)), (whole, whole)], borrowers, strict=True)
    rows = F.array(*(F.struct(x.alias(a), y.alias(b), F.col(n).alias("total_borrowers")) for (x, y), n in kinds))
    return cells.select(*(c for c in cells.columns if c not in (a, b, *borrowers)), F.inline(rows))


DRIVERS = ("city", "tier", "institution_type", "campaign", "weekday", "loan_purpose")


def default_rate_by_driver(
    loans: DataFrame, customers: DataFrame, cities: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Default rate and lift of each value of each suspected driver.

    Loans are first counted per (borrower, weekday, purpose, institution
    type), which bounds the rows any one borrower contributes to the join
    with customers.  The joined rows are counted per combination of all six
    drivers, and only those few combinations are repeated once for each driver.
    """
    types = institutions.select("institution_id", "institution_type")
    per = (
        loans.join(types, "institution_id")
        .groupBy(
            "customer_id",
            F.date_format("disbursement_date", "EEEE").alias("weekday"),
            "loan_purpose",
            "institution_type",
        )
        .agg(F.count(F.lit(1)).alias("_n"), count_where(defaulted()).alias("_d"))
    )
    places = cities.select("city_id", "city_name", "tier_classification")
    joined = per.join(customers.select("customer_id", "city_id", "campaign_flag"), "customer_id").join(places, "city_id")
    values = {
        "city": "city_name", "tier": "tier_classification", "institution_type": "institution_type", "campaign": "campaign_flag",
        "weekday": "weekday", "loan_purpose": "loan_purpose",
    }
    combined = joined.groupBy(*values.values()).agg(F.sum("_n").alias("_n"), F.sum("_d").alias("_d"))
    pairs = F.array(*(F.struct(F.lit(d).alias("driver"), F.col(c).cast("string").alias("driver_value")) for d, c in values.items()))
    long = combined.select(F.inline(pairs), "_n", "_d")
    g = long.groupBy("driver", "driver_value").agg(
        F.sum("_n").cast("long").alias("total_loans"), F.sum("_d").cast("long").alias("defaulted_loans")
    )
    # Every driver splits the same joined loans, so per-driver sums are the book totals.
    per_driver = Window.partitionBy("driver")
    all_n, all_d = F.sum("total_loans").over(per_driver), F.sum("defaulted_loans").over(per_driver)
    return g.select(
        "driver",
        "driver_value",
        "total_loans",
        "defaulted_loans",
        pct("defaulted_loans", "total_loans").alias("default_rate_pct"),
        F.when(all_d > 0, round_ratio(wide("defaulted_loans") * all_n, wide("total_loans") * all_d)).alias("lift"),
    ).orderBy("driver", "driver_value")


def wide(count: str) -> Column:
    """A count as a decimal, so that products of counts do not overflow."""
    return F.col(count).cast("decimal(18,0)")


def cumulative_customers(customers: DataFrame) -> DataFrame:
    """New customers per month of joining and the running number acquired."""
    g = customers.groupBy(month_key("customer_since").alias("join_month")).agg(
        F.count(F.lit(1)).cast("long").alias("new_customers")
    )
    return g.select(
        "join_month", "new_customers", running_sum("new_customers", "join_month").cast("long").alias("cumulative_customers")
    ).orderBy("join_month")


DOLLAR_TO_RUPEE = 83


def currency_normalise(loans: DataFrame, rate: int = DOLLAR_TO_RUPEE) -> DataFrame:
    """Rupee amounts for every loan: International loans are stored in dollars."""
    inr = F.when(
        F.col("program_type") == "International", (money("loan_amount") * F.lit(rate)).cast("double")
    ).otherwise(F.col("loan_amount"))
    return loans.select("loan_id", "program_type", "loan_amount", inr.alias("loan_amount_inr"))


def portfolio_value_restated(loans: DataFrame, rate: int = DOLLAR_TO_RUPEE) -> DataFrame:
    """One row: portfolio value as stored beside the value with dollar amounts in rupees.

    The reports sum amounts as stored, so International loans (kept in
    dollars) are undercounted.  This view restates the totals in rupees and
    counts the loans behind the difference and the negative principals that
    neither total corrects.  All sums are exact two-place decimals.
    """
    intl = F.col("program_type") == "International"
    at_risk = F.col("loan_status").isin("Defaulted", "Overdue")
    inr = F.when(intl, money("loan_amount") * F.lit(rate)).otherwise(money("loan_amount"))
    agg = loans.agg(
        F.count(F.lit(1)).cast("long").alias("total_loans"),
        count_where(intl).alias("international_loans"),
        count_where(F.col("loan_amount") < 0).alias("negative_principal_loans"),
        F.sum(money("loan_amount")).alias("_stored"),
        F.sum(inr).alias("_inr"),
        F.sum(F.when(at_risk, inr)).alias("_risk"),
    )
    return agg.select(
        "total_loans",
        "international_loans",
        "negative_principal_loans",
        crores("_stored").alias("value_as_stored_cr"),
        crores("_inr").alias("value_in_rupees_cr"),
        F.when(F.col("total_loans") > 0, crores(F.coalesce("_risk", F.lit(0)))).alias("at_risk_value_in_rupees_cr"),
    )


def institution_scorecard(loans: DataFrame, institutions: DataFrame) -> DataFrame:
    """Every institution: loans, defaults, default rate, timing, defaulted value and a risk grade.

    The grade uses the portfolio health ladder on the institution's default
    rate.  Institutions without loans stay listed with no rate or grade.
    Loans are reduced to one row per institution before the (small) join.
    """
    dated = defaulted() & F.col("default_date").isNotNull()
    per = loans.groupBy("institution_id").agg(
        F.count(F.lit(1)).cast("long").alias("loans"),
        count_where(defaulted()).alias("defaults"),
        F.sum(F.when(dated, F.datediff("default_date", "disbursement_date"))).alias("_days"),
        count_where(dated).alias("_dated"),
        F.sum(F.when(defaulted(), money("loan_amount"))).alias("_amount"),
    )
    inst = institutions.select("institution_id", "institution_name", "institution_type", "placement_rate")
    j = inst.join(per, "institution_id", "left")
    rate = pct("defaults", "loans")
    return (
        j.select(
            "institution_id",
            "institution_name",
            "institution_type",
            "placement_rate",
            F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
            F.coalesce("defaults", F.lit(0)).cast("long").alias("defaults"),
            rate.alias("default_rate_pct"),
            round_ratio("_days", "_dated", 0).alias("avg_days_to_default"),
            crores(F.coalesce("_amount", F.lit(0))).alias("defaulted_value_cr"),
        )
        .withColumn("risk_grade", band("default_rate_pct", HEALTH))
        .orderBy(F.desc_nulls_last("default_rate_pct"), "institution_id")
    )


def repeat_borrower_defaults(loans: DataFrame) -> DataFrame:
    """Default rate of borrowers' first loans against their second and later loans.

    A borrower's first loan is the earliest disbursement (ties by loan id).  One
    aggregate per borrower finds its status beside the borrower's totals, and
    the repeat loans are what is left; partial aggregation keeps a borrower with
    a third of all loans from landing in one task.
    """
    first = F.min_by(defaulted(), F.struct("disbursement_date", "loan_id")).cast("long")
    per = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), count_where(defaulted()).alias("_d"), first.alias("_f"))
    whole = per.agg(F.count(F.lit(1)).alias("_b"), *(F.sum(c).alias(c) for c in ("_n", "_d", "_f")))
    kinds = [("first loan", F.col("_b"), F.col("_f")), ("repeat loan", F.col("_n") - F.col("_b"), F.col("_d") - F.col("_f"))]
    rows = F.array(*(F.struct(F.lit(k).alias("loan_sequence"), n.alias("loans"), d.alias("defaulted_loans")) for k, n, d in kinds))
    return (
        whole.select(F.inline(rows))
        .where("loans > 0")
        .withColumn("default_rate_pct", pct("defaulted_loans", "loans"))
        .orderBy("loan_sequence")
    )


def state_exposure_concentration(
    loans: DataFrame, customers: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Each state's share of the book's exposure and its default rate, with the concentration index.

    ``hhi`` is the Herfindahl-Hirschman index of exposure across states
    (sum of squared percentage shares, 0 to 10,000), the same on every row.
    Loans are summed per borrower before the join to places; every figure is
    computed from exact paise totals and rounded once.
    """
    per = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(defaulted()).alias("_d"),
        F.sum(money("loan_amount")).alias("_v"),
    )
    places = cities.select("city_id", "state_id").join(
        states.select("state_id", "state_name"), "state_id"
    )
    by_state = (
        per.join(customers.select("customer_id", "city_id"), "customer_id")
        .join(places, "city_id")
        .groupBy("state_name")
        .agg(F.sum("_n").cast("long").alias("loans"), F.sum("_d").cast("long").alias("defaulted_loans"),
             F.sum("_v").alias("_v"))
    )
    # One row per state: the book totals are windows over a few dozen rows.
    paise = (F.col("_v") * 100).cast("decimal(38,0)")
    with_totals = by_state.withColumns({"_p": paise}).withColumns({"_tp": total("_p")})
    # Shares to twelve places keep the squares within 38 digits for a book of any size.
    share = F.when(F.col("_tp") > 0, F.call_function("div", (F.col("_p") * 10**12).cast("decimal(38,0)"), F.col("_tp"))).cast("decimal(18,0)")
    with_totals = with_totals.withColumns({"_share": share}).withColumns({"_sq": total(F.col("_share") * F.col("_share"))})
    return with_totals.select(
        "state_name",
        "loans",
        "defaulted_loans",
        pct("defaulted_loans", "loans").alias("default_rate_pct"),
        crores("_v").alias("exposure_cr"),
        round_ratio(F.col("_p") * 100, "_tp", 2).alias("exposure_share_pct"),
        round_ratio(F.col("_sq"), F.lit(Decimal(10**20)), 2).alias("hhi"),
    ).orderBy(F.desc("exposure_share_pct"), "state_name")


# Debt-to-income bands: total borrowing as a multiple of annual income, lower bound inclusive.
DTI_BANDS = (("<1x", 0, 1), ("1x-2x", 1, 2), ("2x-3x", 2, 3), ("3x+", 3, None))
NO_INCOME = "no income"


def debt_to_income_risk(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Default rate by the borrower's total borrowing as a multiple of annual income.

    Loans are summed per borrower before the join (a borrower with a third
    of all loans is collapsed map-side).  Bands compare exact two-place
    amounts: a borrower is in "1x-2x" when income <= total < 2 x income.
    Borrowers without a positive income get their own band.
    """
    per = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(defaulted()).alias("_d"),
        F.sum(money("loan_amount")).alias("_total"),
    )
    j = per.join(customers.select("customer_id", money("annual_income").alias("_income")), "customer_id")
    total, income = F.col("_total").cast("decimal(38,2)"), F.col("_income").cast("decimal(38,2)")
    label = F.when(income.isNull() | (income <= 0), F.lit(NO_INCOME))
    for name, _, high in DTI_BANDS:
        label = label.when(total < income * high, F.lit(name)) if high is not None else label.otherwise(F.lit(name))
    order = F.when(F.col("dti_band") == NO_INCOME, F.lit(len(DTI_BANDS)))
    for i, (name, _, _) in enumerate(DTI_BANDS):
        order = order.when(F.col("dti_band") == name, F.lit(i))
    return (
        j.groupBy(label.alias("dti_band"))
        .agg(F.count(F.lit(1)).cast("long").alias("borrowers"), F.sum("_n").cast("long").alias("loans"),
             F.sum("_d").cast("long").alias("defaulted_loans"))
        .withColumn("default_rate_pct", pct("defaulted_loans", "loans"))
        .orderBy(order)
    )


# Jobs over a book folder -------------------------------------------------------------


def customer_full_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return full_ranking(Book(spark, folder).loans("customer_id", "loan_amount"))


def top_decile_customers(spark: SparkSession, folder: str) -> DataFrame:
    return top_fraction(Book(spark, folder).loans("customer_id", "loan_amount"))


def top_decile_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return top_fraction_approx(Book(spark, folder).loans("customer_id", "loan_amount"))


def segment_drilldown_job(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    b = Book(spark, folder)
    return segment_drilldown(b.loans("customer_id", "loan_status"), b.customers("income_bracket", "city_id"), b.raw("dim_city"), k)


def rolling_average_job(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return rolling_average(Book(spark, folder).loans("disbursement_date"), n)


def declining_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return declining_months(Book(spark, folder).loans("disbursement_date"))


def quarter_over_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarter_over_quarter(Book(spark, folder).loans("disbursement_date", "loan_amount"))


def year_over_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return year_over_year(Book(spark, folder).loans("disbursement_date"))


def seasonal_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_index(Book(spark, folder).loans("disbursement_date"))


def trend_forecast_job(spark: SparkSession, folder: str, horizon: int = 6) -> DataFrame:
    return trend_forecast(Book(spark, folder).loans("disbursement_date"), horizon)


def segment_trend_forecast_job(spark: SparkSession, folder: str, by: str = "loan_purpose", horizon: int = 6) -> DataFrame:
    return segment_trend_forecast(Book(spark, folder).loans("disbursement_date", by), by, horizon)


def risk_dashboard_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's rows, kept as the table ``risk_dashboard.cube``."""
    b = Book(spark, folder)
    columns = ("loan_id", "customer_id", "institution_id", "disbursement_date", "loan_amount", "loan_status")
    # Copies of a loan have the same borrower, so they meet where the borrower's loans do.
    loans = dealt_by(b.raw("loans").select(*columns), "customer_id").distinct()
    rows = risk_dashboard_cube(loans, b.customers("city_id", "income_bracket"), b.raw("dim_city"), b.raw("dim_state"), b.raw("institutions"))
    catalog.ensure_schema(spark, DASHBOARD_SCHEMA)
    return catalog.save(rows, DASHBOARD_SCHEMA, "cube")


def vintage_curves(loans: DataFrame) -> DataFrame:
    """Cumulative default rate of each monthly disbursement cohort by months on book.

    Month ``m`` of a cohort counts its defaults dated up to the cohort month
    plus ``m``; a default dated before its own disbursement (a known data
    fault) therefore counts from month 0, and a default without a date is
    not placed.  Each cohort runs from month 0 to the last month seen in the
    book, so cohorts can be compared at equal age.

    The work is one pass over the loans to per-cohort and per-(cohort,
    month) counts; the curve grid has cohorts x months rows, a few
    thousand at most, and its running sums are partitioned by cohort.
    """
    cohort = month_index(month_key("disbursement_date"))
    dated = loans.select(
        cohort.alias("_c"),
        F.when(defaulted() & F.col("default_date").isNotNull(), month_index(month_key("default_date"))).alias("_d"),
    )
    sizes = dated.groupBy("_c").agg(
        F.count(F.lit(1)).alias("loans"), F.max("_d").alias("_last_default")
    )
    (last,) = fetch_one(sizes.agg(F.greatest(F.max("_c"), F.max("_last_default"))))
    if last is None:
        return sizes.where(F.lit(False)).select(
            month_of_index("_c").alias("cohort_month"), F.lit(0).cast("long").alias("months_on_book"), "loans",
            F.lit(0).cast("long").alias("defaults_in_month"), F.lit(0).cast("long").alias("cumulative_defaults"),
            F.lit(None).cast("double").alias("cumulative_default_rate_pct"),
        )
    by_month = (
        dated.where(F.col("_d").isNotNull())
        .groupBy("_c", F.greatest(F.col("_d") - F.col("_c"), F.lit(0)).alias("months_on_book"))
        .agg(F.count(F.lit(1)).alias("defaults_in_month"))
    )
    grid = sizes.select("_c", "loans", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("_c"))).alias("months_on_book"))
    curve = grid.join(by_month, ["_c", "months_on_book"], "left").fillna(0, ["defaults_in_month"])
    return curve.select(
        month_of_index("_c").alias("cohort_month"),
        F.col("months_on_book").cast("long").alias("months_on_book"),
        "loans",
        F.col("defaults_in_month").cast("long").alias("defaults_in_month"),
        running_sum("defaults_in_month", "months_on_book", ["_c"]).cast("long").alias("cumulative_defaults"),
    ).withColumn("cumulative_default_rate_pct", pct("cumulative_defaults", "loans"))


def campaign_cohort_impact(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Default rate of campaign-cohort borrowers against other borrowers of the same credit band.

    Comparing within a credit band separates the campaign's own effect from
    its borrowers' weaker scores.  Loans are reduced to one row per borrower
    before the join; the rate gap is computed exactly and rounded once.
    """
    per = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), count_where(defaulted()).alias("_d")
    )
    people = customers.select(
        "customer_id",
        band("cibil_score", CREDIT_SCORE).alias("score_band"),
        F.col("campaign_flag").isNotNull().alias("_in"),
    )
    j = per.join(people, "customer_id")

    def part(flag: bool, c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_in") == flag, F.col(c))), F.lit(0)).cast("long")

    g = j.groupBy("score_band").agg(
        part(True, "_n").alias("campaign_loans"), part(True, "_d").alias("campaign_defaults"),
        part(False, "_n").alias("other_loans"), part(False, "_d").alias("other_defaults"),
    )
    cn, cd, on, od = (wide(c) for c in ("campaign_loans", "campaign_defaults", "other_loans", "other_defaults"))
    return g.select(
        "score_band",
        "campaign_loans",
        "campaign_defaults",
        pct("campaign_defaults", "campaign_loans").alias("campaign_default_rate_pct"),
        "other_loans",
        "other_defaults",
        pct("other_defaults", "other_loans").alias("other_default_rate_pct"),
        # 100 * (cd/cn - od/on), exact, rounded once.
        round_ratio((cd * on - od * cn) * F.lit(100), cn * on, 2).alias("rate_gap_pct"),
    ).orderBy(band_order("score_band", CREDIT_SCORE))


def default_rate_by_driver_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    cols = ("customer_id", "institution_id", "disbursement_date", "loan_purpose", "loan_status")
    return default_rate_by_driver(
        b.loans(*cols), b.customers("city_id", "campaign_flag"), b.raw("dim_city"), b.raw("institutions")
    )


def cumulative_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_customers(Book(spark, folder).customers("customer_since"))


def dq_currency_normalise(spark: SparkSession, folder: str) -> DataFrame:
    return currency_normalise(Book(spark, folder).loans("program_type", "loan_amount"))


def vintage_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    return vintage_curves(Book(spark, folder).loans("disbursement_date", "default_date", "loan_status"))


def campaign_cohort_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return campaign_cohort_impact(b.loans("customer_id", "loan_status"), b.customers("cibil_score", "campaign_flag"))


def portfolio_value_restated_job(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio_value_restated(Book(spark, folder).loans("program_type", "loan_status", "loan_amount"))


def institution_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    cols = ("institution_id", "loan_status", "loan_amount", "disbursement_date", "default_date")
    return institution_scorecard(b.loans(*cols), b.raw("institutions"))


def repeat_borrower_defaults_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_borrower_defaults(Book(spark, folder).loans("customer_id", "disbursement_date", "loan_status"))


def state_exposure_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return state_exposure_concentration(
        b.loans("customer_id", "loan_status", "loan_amount"), b.customers("city_id"), b.raw("dim_city"), b.raw("dim_state")
    )


def debt_to_income_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return debt_to_income_risk(b.loans("customer_id", "loan_status", "loan_amount"), b.customers("annual_income"))
