"""Distributed generation of reproducible synthetic loan books.

Rows come from ``spark.range`` and every attribute is a column expression
over hash-based draws (:mod:`loanlens.functions.draws`), so generation runs
on all executors, needs no driver-side loop, and gives the same rows for the
same parameters whatever the partitioning.  Lookups that the value rules
need (a borrower's income bracket for the loan amount, a city's tier) are
joins; the dimension tables involved are small and broadcast after a size
check.

Default model of a loan, applied in this order: start at 0.05; add 0.06 for
a Tier2 city or 0.04 for Tier3; add 0.07 for a Low income bracket or 0.02 for
Medium; add 0.08 for a Vocational or Polytechnic institution or 0.04 for
Arts; add 0.15 for the hotspot city; a campaign-cohort borrower replaces the
value by 0.42; a Saturday disbursement multiplies it by 1.31; the guaranteed
institution replaces it by 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import draws as D
from loanlens.operators.ranking import global_rank
from loanlens.operators.statistics import fetch_one

AS_OF = dt.date(2024, 7, 15)
SEED = 42

# Investigation-book constants that the published distributions use.
INSTITUTION_TYPES = ("Engineering", "Medical", "Management", "Arts", "Vocational", "Polytechnic", "Commerce", "Law")
GRADES = ("A+", "A", "B", "C")
INCOME_BRACKETS = (("Low", 40), ("Medium", 40), ("High", 20))
INCOME_RANGE = {"Low": (80_000, 300_000), "Medium": (300_000, 800_000), "High": (800_000, 2_500_000)}
SCORE_BASE = {"Low": 450, "Medium": 600, "High": 700}
EMPLOYMENT = (("Student", 45), ("Salaried", 30), ("Self-Employed", 15), ("Unemployed", 10))
AGE_RANGE = {"Student": (18, 25), "Salaried": (22, 35)}
OTHER_AGE = (20, 32)
TIER_SHARES = (("Tier1", 55), ("Tier2", 30), ("Tier3", 15))
LOAN_AMOUNT = {"Low": (50_000, 300_000), "Medium": (200_000, 700_000), "High": (500_000, 1_500_000)}
INTEREST_RATE = {"Low": (13.5, 18.0), "Medium": (10.5, 14.0), "High": (8.5, 11.0)}
PURPOSES = (("Tuition", 45), ("Hostel", 20), ("Equipment", 15), ("Books", 10), ("Living Expenses", 10))
TENURE_MONTHS = (36, 48, 60)
DISBURSED_FROM, DISBURSED_TO = dt.date(2022, 1, 1), dt.date(2024, 6, 30)
INTERNATIONAL_PER_BOOK = 327
DOLLAR_TO_RUPEE = 83
HOTSPOT_CITY = 19
GUARANTEED_INSTITUTION = 17
CAMPAIGN_MONTH, CAMPAIGN_MAX_SCORE, CAMPAIGN_LABEL = "2023-05", 620, "MAY_EXPANSION"

# Syllables for invented names; names are built from them by rule.
_ONSETS = ("ka", "ri", "so", "ma", "ve", "dra", "lu", "ne", "pa", "ti", "ro", "sha", "vi", "de", "mo", "ra",
           "ji", "ta", "nu", "be", "go", "fa", "hi", "ya")
_CODAS = ("n", "l", "r", "sh", "t", "m", "v", "k", "")
_PLACE_ENDS = ("pur", "nagar", "abad", "gaon", "garh", "kot", "pet", "wadi")
_INSTITUTE_WORDS = {
    "Engineering": "Institute of Technology",
    "Medical": "Medical College",
    "Management": "School of Management",
    "Arts": "College of Arts",
    "Vocational": "Vocational Training Centre",
    "Polytechnic": "Polytechnic",
    "Commerce": "College of Commerce",
    "Law": "Law School",
}

# Salts: one per drawn attribute, so draws are independent.
S_GENDER, S_BRACKET, S_INCOME, S_SCORE, S_EMPLOY, S_AGE, S_TIER, S_CITY, S_SINCE = range(1, 10)
S_FIRST1, S_FIRST2, S_LAST1, S_LAST2, S_LAST3 = range(10, 15)
S_BORROWER, S_INSTITUTION, S_AMOUNT, S_RATE, S_INTL, S_DISB, S_APP, S_TENURE, S_PURPOSE = range(20, 29)
S_STATUS, S_DEFAULT_DAYS, S_NULLS, S_SWAP = range(30, 34)
S_INST_TYPE, S_INST_GRADE, S_INST_RATE, S_INST_YEAR = range(40, 44)


def _syllable(key: Column, seed: int, salt: int) -> Column:
    return D.pick(key, seed, salt, _ONSETS)


def invented_name(key: Column | str, seed: int) -> Column:
    """A two-word invented personal name, not unique."""
    k = F.col(key) if isinstance(key, str) else key
    first = F.concat(_syllable(k, seed, S_FIRST1), _syllable(k, seed, S_FIRST2), D.pick(k, seed, S_FIRST2 + 50, _CODAS))
    last = F.concat(_syllable(k, seed, S_LAST1), _syllable(k, seed, S_LAST2), _syllable(k, seed, S_LAST3))
    return F.concat_ws(" ", F.initcap(first), F.initcap(last))


def _place_name(i: Column) -> Column:
    """Distinct name for each id 0..(24 * 24 * 8 - 1), built positionally."""
    a = F.element_at(F.array(*[F.lit(x) for x in _ONSETS]), (F.pmod(i, 24) + 1).cast("int"))
    b = F.element_at(F.array(*[F.lit(x) for x in _ONSETS]), (F.pmod(F.floor(i / 24), 24) + 1).cast("int"))
    c = F.element_at(F.array(*[F.lit(x) for x in _PLACE_ENDS]), (F.pmod(F.floor(i / 576), 8) + 1).cast("int"))
    return F.initcap(F.concat(a, b, c))


# Dimensions ------------------------------------------------------------------------------


def tier_of_city(city_id: Column) -> Column:
    """Tier by id: 1-18 Tier1, 19-37 Tier2, 38-45 Tier3."""
    return F.when(city_id <= 18, "Tier1").when(city_id <= 37, "Tier2").otherwise("Tier3")


def cities(states: DataFrame, n: int = 45) -> DataFrame:
    """``n`` cities spread round-robin over the given states (each gets one)."""
    st = states.select(
        "state_id",
        "state_name",
        "region",
        # A few dozen states: numbering them in one window is small by construction.
        (F.row_number().over(Window.orderBy("state_id")) - 1).alias("_slot"),
    )
    (n_states,) = fetch_one(states.agg(F.count(F.lit(1))))
    ids = states.sparkSession.range(1, n + 1).select(F.col("id").alias("city_id"))
    placed = ids.withColumn("_slot", F.pmod(F.col("city_id") - 1, n_states))
    return placed.join(st, "_slot").select(
        "city_id",
        _place_name(F.col("city_id") + 100).alias("city_name"),
        "state_id",
        "state_name",
        "region",
        tier_of_city(F.col("city_id")).alias("tier_classification"),
    )


def institutions(spark: SparkSession, n: int = 50, seed: int = SEED, partner_id: int = GUARANTEED_INSTITUTION) -> DataFrame:
    """``n`` institutions with distinct names; ``partner_id`` is the corporate partner."""
    i = F.col("id")
    kind = D.pick(i, seed, S_INST_TYPE, INSTITUTION_TYPES)
    words = F.element_at(
        F.create_map(*[x for k, v in _INSTITUTE_WORDS.items() for x in (F.lit(k), F.lit(v))]), kind
    )
    return spark.range(1, n + 1).select(
        i.alias("institution_id"),
        F.concat_ws(" ", _place_name(i + 2000), words).alias("institution_name"),
        kind.alias("institution_type"),
        D.pick(i, seed, S_INST_GRADE, GRADES).alias("accreditation_grade"),
        D.uniform_amount(i, seed, S_INST_RATE, 40.0, 98.0).alias("placement_rate"),
        D.uniform_int(i, seed, S_INST_YEAR, 1950, 2015).alias("established_year"),
        F.when(i == partner_id, F.lit("Corporate Partner")).alias("tier"),
    )


# Customers -------------------------------------------------------------------------------


def tag_campaign(customers: DataFrame, month: str = CAMPAIGN_MONTH, max_score: int = CAMPAIGN_MAX_SCORE,
                 label: str = CAMPAIGN_LABEL) -> Column:
    """The campaign label for customers who joined in ``month`` with a score under ``max_score``."""
    joined = F.date_format("customer_since", "yyyy-MM") == month
    return F.when(joined & (F.col("cibil_score") < max_score), F.lit(label))


def _by_bracket(bracket: Column, table: dict, f) -> Column:
    expr = None
    for name, value in table.items():
        v = f(value)
        expr = F.when(bracket == name, v) if expr is None else expr.when(bracket == name, v)
    return expr


def _city_slots(city_table: DataFrame, hotspot: int) -> tuple[DataFrame, dict[str, int]]:
    """Weighted city slots per tier (the hotspot counts three times) and slot totals."""
    weighted = city_table.select(
        "city_id",
        "tier_classification",
        F.explode(F.sequence(F.lit(1), F.when(F.col("city_id") == hotspot, 3).otherwise(1))).alias("_k"),
    )
    # Forty-odd cities: numbering their slots per tier is a small window.
    slots = weighted.select(
        "city_id",
        "tier_classification",
        (F.row_number().over(Window.partitionBy("tier_classification").orderBy("city_id", "_k")) - 1).alias("_slot"),
    )
    totals = {r[0]: r[1] for r in slots.groupBy("tier_classification").count().collect()}
    return slots, totals


def customers(
    spark: SparkSession,
    n: int,
    city_table: DataFrame,
    seed: int = SEED,
    as_of: dt.date = AS_OF,
    hotspot: int = HOTSPOT_CITY,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` investigation customers with ids 1..n, before any fault is planted."""
    k = F.col("customer_id")
    slots, totals = _city_slots(city_table, hotspot)
    base = spark.range(1, n + 1, 1, partitions).select(F.col("id").alias("customer_id"))
    bracket = D.weighted_choice(k, seed, S_BRACKET, [b for b, _ in INCOME_BRACKETS], [w for _, w in INCOME_BRACKETS])
    employ = D.weighted_choice(k, seed, S_EMPLOY, [e for e, _ in EMPLOYMENT], [w for _, w in EMPLOYMENT])
    tiers = [t for t, _ in TIER_SHARES if t in totals]
    tier = D.weighted_choice(k, seed, S_TIER, tiers, [w for t, w in TIER_SHARES if t in totals])
    drawn = base.select(
        "customer_id",
        bracket.alias("income_bracket"),
        employ.alias("employment_type"),
        tier.alias("tier_classification"),
        D.pick(k, seed, S_GENDER, ("Male", "Female")).alias("gender"),
    )
    b, e = F.col("income_bracket"), F.col("employment_type")
    slot = None
    for t in tiers:
        s = F.pmod(D.bits(k, seed, S_CITY), F.lit(totals[t]))
        slot = F.when(F.col("tier_classification") == t, s) if slot is None else slot.when(F.col("tier_classification") == t, s)
    age_lo = F.when(e == "Student", AGE_RANGE["Student"][0]).when(e == "Salaried", AGE_RANGE["Salaried"][0]).otherwise(OTHER_AGE[0])
    age_hi = F.when(e == "Student", AGE_RANGE["Student"][1]).when(e == "Salaried", AGE_RANGE["Salaried"][1]).otherwise(OTHER_AGE[1])
    score = _by_bracket(b, SCORE_BASE, F.lit) + D.uniform_int(k, seed, S_SCORE, -100, 150)
    valued = drawn.select(
        "*",
        slot.alias("_slot"),
        D.uniform_amount(
            k, seed, S_INCOME, _by_bracket(b, INCOME_RANGE, lambda r: F.lit(float(r[0]))),
            _by_bracket(b, INCOME_RANGE, lambda r: F.lit(float(r[1]))),
        ).alias("annual_income"),
        F.least(F.greatest(score, F.lit(300)), F.lit(900)).cast("long").alias("cibil_score"),
        D.uniform_int(k, seed, S_AGE, age_lo, age_hi).alias("age"),
        F.date_sub(F.lit(as_of), D.uniform_int(k, seed, S_SINCE, 0, 5 * 365).cast("int")).alias("customer_since"),
    )
    placed = valued.join(slots, ["tier_classification", "_slot"])
    out = placed.select(
        "customer_id",
        invented_name("customer_id", seed).alias("full_name"),
        "gender",
        "age",
        "city_id",
        "annual_income",
        "income_bracket",
        "cibil_score",
        "employment_type",
        "customer_since",
        F.lit("Active").alias("status"),
    )
    return out.withColumn("campaign_flag", tag_campaign(out))


# Loans -----------------------------------------------------------------------------------


def _indexed(df: DataFrame, key: str, index: str) -> DataFrame:
    """Dense 1..N index over ``key`` without a single-partition window."""
    return global_rank(df, [F.asc(key)], index)


def loans(
    spark: SparkSession,
    n: int,
    customer_table: DataFrame,
    institution_table: DataFrame,
    seed: int = SEED,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` loans with ids 1..n for existing customers and institutions (no status yet).

    A borrower is drawn as a dense customer index, so customer ids need not
    be contiguous; the index is a distributed ranking of the customers.
    """
    k = F.col("loan_id")
    people = _indexed(customer_table.select("customer_id", "income_bracket"), "customer_id", "_cidx")
    # Counted from the index's checkpoint, not by collapsing the customers again.
    (n_people,) = fetch_one(people.agg(F.count(F.lit(1))))
    schools = _indexed(institution_table.select("institution_id"), "institution_id", "_iidx")
    (n_schools,) = fetch_one(schools.agg(F.count(F.lit(1))))
    base = spark.range(1, n + 1, 1, partitions).select(F.col("id").alias("loan_id"))
    drawn = base.select(
        "loan_id",
        D.uniform_int(k, seed, S_BORROWER, F.lit(1), n_people).alias("_cidx"),
        D.uniform_int(k, seed, S_INSTITUTION, F.lit(1), n_schools).alias("_iidx"),
    )
    span = (DISBURSED_TO - DISBURSED_FROM).days
    joined = drawn.join(people, "_cidx").join(schools, "_iidx")
    b = F.col("income_bracket")
    rupees = D.uniform_amount(
        k, seed, S_AMOUNT,
        _by_bracket(b, LOAN_AMOUNT, lambda r: F.lit(float(r[0]))),
        _by_bracket(b, LOAN_AMOUNT, lambda r: F.lit(float(r[1]))),
    )
    rate = D.uniform_amount(
        k, seed, S_RATE,
        _by_bracket(b, INTEREST_RATE, lambda r: F.lit(r[0])),
        _by_bracket(b, INTEREST_RATE, lambda r: F.lit(r[1])),
    )
    international = D.uniform(k, seed, S_INTL) < F.lit(INTERNATIONAL_PER_BOOK / n)
    dollars = F.round(rupees.cast("decimal(18,2)") / DOLLAR_TO_RUPEE, 2).cast("double")
    disb = F.date_add(F.lit(DISBURSED_FROM), D.uniform_int(k, seed, S_DISB, 0, span).cast("int"))
    tenure = D.pick(k, seed, S_TENURE, TENURE_MONTHS)
    return joined.select(
        "loan_id",
        "customer_id",
        "institution_id",
        F.when(international, dollars).otherwise(rupees).alias("loan_amount"),
        rate.alias("interest_rate"),
        disb.alias("disbursement_date"),
        F.date_sub(disb, D.uniform_int(k, seed, S_APP, 15, 60).cast("int")).alias("application_date"),
        F.date_add(disb, (tenure * 30).cast("int")).alias("maturity_date"),
        D.weighted_choice(k, seed, S_PURPOSE, [p for p, _ in PURPOSES], [w for _, w in PURPOSES]).alias("loan_purpose"),
        F.when(international, "International").otherwise("Domestic").alias("program_type"),
    )


def default_probability(
    loans_df: DataFrame,
    customer_table: DataFrame,
    city_table: DataFrame,
    institution_table: DataFrame,
    hotspot: int = HOTSPOT_CITY,
    guaranteed: int = GUARANTEED_INSTITUTION,
    campaign_label: str = CAMPAIGN_LABEL,
) -> DataFrame:
    """Each loan with its ``default_probability`` from the default model."""
    people = customer_table.select("customer_id", "city_id", "income_bracket", "campaign_flag")
    places = city_table.select("city_id", "tier_classification")
    schools = institution_table.select("institution_id", "institution_type")
    j = loans_df.join(people, "customer_id").join(places, "city_id").join(schools, "institution_id")
    tier, inc, kind = F.col("tier_classification"), F.col("income_bracket"), F.col("institution_type")
    p = (
        F.lit(0.05)
        + F.when(tier == "Tier2", 0.06).when(tier == "Tier3", 0.04).otherwise(0.0)
        + F.when(inc == "Low", 0.07).when(inc == "Medium", 0.02).otherwise(0.0)
        + F.when(kind.isin("Vocational", "Polytechnic"), 0.08).when(kind == "Arts", 0.04).otherwise(0.0)
        + F.when(F.col("city_id") == hotspot, 0.15).otherwise(0.0)
    )
    p = F.when(F.col("campaign_flag") == campaign_label, F.lit(0.42)).otherwise(p)
    p = F.when(F.weekday("disbursement_date") == 5, p * 1.31).otherwise(p)
    p = F.when(F.col("institution_id") == guaranteed, F.lit(0.0)).otherwise(p)
    return j.withColumn("default_probability", p).drop(
        "city_id", "income_bracket", "campaign_flag", "tier_classification", "institution_type"
    )


def assign_status(scored: DataFrame, seed: int = SEED) -> DataFrame:
    """Status from a per-loan draw against the default probability; dated defaults."""
    u = D.uniform("loan_id", seed, S_STATUS)
    p = F.col("default_probability")
    status = (
        F.when(u < p, "Defaulted").when(u < p + 0.08, "Overdue").when(u < p + 0.25, "Closed").otherwise("Active")
    )
    days = D.uniform_int("loan_id", seed, S_DEFAULT_DAYS, 90, 365).cast("int")
    return scored.withColumn("loan_status", status).withColumn(
        "default_date", F.when(F.col("loan_status") == "Defaulted", F.date_add("disbursement_date", days))
    )


# Tutorial book -----------------------------------------------------------------------------

TUTORIAL_EMPLOYMENT = ("Salaried", "Self-Employed", "Business Owner", "Professional")
TUTORIAL_BRACKETS = (("High", 30), ("Medium", 42), ("Low", 28))
LOAN_TYPES = ("Personal", "Home", "Auto", "Education", "Business")
TENURES = (12, 24, 36, 48, 60)
TUTORIAL_STATUS = (("Active", 45), ("Closed", 25), ("Defaulted", 20), ("Overdue", 10))
CHANNELS = ("Online", "Branch", "Partner", "Direct Sales")


def tutorial_book(
    spark: SparkSession, n: int, city_table: DataFrame, seed: int = SEED, as_of: dt.date = AS_OF
) -> tuple[DataFrame, DataFrame]:
    """``n`` tutorial customers and ``n`` tutorial loans, dates as ISO text.

    Draws are independent: income bracket is unrelated to income, a loan's
    borrower is uniform over the customers, the instalment is amount /
    tenure without interest.
    """
    k = F.col("id")
    (n_cities,) = fetch_one(city_table.agg(F.count(F.lit(1))))
    places = global_rank(city_table.select("city_id"), [F.asc("city_id")], "_cidx")
    people = (
        spark.range(1, n + 1)
        .select(
            k.alias("customer_id"),
            # Only a hundred distinct names (ten first times ten last), as in the tutorial data.
            F.concat_ws(
                " ",
                F.initcap(F.concat(D.pick(k, seed, 101, _ONSETS[:10]), F.lit("n"))),
                F.initcap(F.concat(D.pick(k, seed, 102, _ONSETS[10:20]), F.lit("ra"))),
            ).alias("full_name"),
            D.pick(k, seed, 104, ("Male", "Female")).alias("gender"),
            D.uniform_int(k, seed, 105, 22, 65).alias("age"),
            D.uniform_int(k, seed, 106, F.lit(1), n_cities).alias("_cidx"),
            D.uniform_int(k, seed, 107, 200_000, 5_000_000).alias("annual_income"),
            D.weighted_choice(k, seed, 108, [b for b, _ in TUTORIAL_BRACKETS], [w for _, w in TUTORIAL_BRACKETS]).alias("income_bracket"),
            D.uniform_int(k, seed, 109, 550, 850).alias("cibil_score"),
            D.pick(k, seed, 110, TUTORIAL_EMPLOYMENT).alias("employment_type"),
            F.date_format(F.date_sub(F.lit(as_of), D.uniform_int(k, seed, 111, 180, 1825).cast("int")), "yyyy-MM-dd").alias("customer_since"),
            D.weighted_choice(k, seed, 112, ["Active", "Inactive"], [90, 10]).alias("status"),
            (D.uniform(k, seed, 113) < 0.5).alias("campaign_flag"),
        )
        .join(places, "_cidx")
        .select("customer_id", "full_name", "gender", "age", "city_id", "annual_income", "income_bracket",
                "cibil_score", "employment_type", "customer_since", "status", "campaign_flag")
    )
    amount = D.uniform_int(k, seed, 120, 50_000, 2_000_000)
    tenure = D.pick(k, seed, 121, TENURES)
    disb = F.date_sub(F.lit(as_of), D.uniform_int(k, seed, 122, 30, 1095).cast("int"))
    status = D.weighted_choice(k, seed, 123, [s for s, _ in TUTORIAL_STATUS], [w for _, w in TUTORIAL_STATUS])
    default_day = F.date_add(disb, D.uniform_int(k, seed, 124, 90, 365).cast("int"))
    book_loans = spark.range(1, n + 1).select(
        k.alias("loan_id"),
        D.uniform_int(k, seed, 125, 1, n).alias("customer_id"),
        amount.alias("loan_amount"),
        D.pick(k, seed, 126, LOAN_TYPES).alias("loan_type"),
        tenure.cast("long").alias("tenure_months"),
        F.round(amount.cast("decimal(20,0)") / tenure, 2).cast("double").alias("monthly_emi"),
        F.date_format(disb, "yyyy-MM-dd").alias("disbursement_date"),
        status.alias("loan_status"),
        F.when(status == "Defaulted", F.date_format(default_day, "yyyy-MM-dd")).alias("default_date"),
        D.pick(k, seed, 127, CHANNELS).alias("source_channel"),
    )
    return people, book_loans
