"""Has the mix of borrowers and loans drifted since a baseline year?

Loans are counted per borrower, quarter and size band before they meet the
borrowers, then per combination of bands.  What follows runs over a few
thousand rows at any size of the book.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import bands
from loanlens.sources.book import Book

AS_OF = dt.date(2024, 7, 15)
FEATURES = {"cibil_score": bands.CREDIT_SCORE, "age": bands.AGE, "annual_income": bands.INCOME, "loan_amount": bands.LOAN_SIZE}
#: Smaller shares count as this one, so that an empty band leaves the index finite.
LEAST_SHARE = 0.0001


def banded(feature: str) -> Column:
    """The band of a value; values outside all bands, NULL too, share one without a name."""
    return F.coalesce(bands.band(feature, FEATURES[feature]), F.lit("")).alias(feature)


def stability_index(now: str, then: str) -> Column:
    """Population stability index of two mixes, each a map from band to its loans."""

    def share(mix: str, band: Column) -> Column:
        whole = F.aggregate(F.map_values(mix), F.lit(0).cast("long"), lambda total, n: total + n)
        return F.greatest(F.coalesce(F.try_element_at(mix, band), F.lit(0)) / whole, F.lit(LEAST_SHARE))

    seen = F.array_sort(F.array_union(F.map_keys(now), F.map_keys(then)))
    terms = F.transform(seen, lambda band: (share(now, band) - share(then, band)) * F.ln(share(now, band) / share(then, band)))
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def population_stability(loans: DataFrame, customers: DataFrame, baseline_year: int = 2022, as_of: dt.date = AS_OF) -> DataFrame:
    """Stability index of each feature per quarter after ``baseline_year``, against that year's loans.

    The index is NULL if the baseline year has no loans.
    """
    day = F.col("disbursement_date")
    period = F.when(F.year(day) > baseline_year, F.concat_ws("-Q", F.year(day), F.quarter(day))).otherwise("")
    since = loans.where((day <= F.lit(as_of)) & (F.year(day) >= baseline_year))
    held = since.groupBy("customer_id", period.alias("quarter"), banded("loan_amount")).agg(F.count("*").alias("n"))
    attributes = customers.select("customer_id", *(banded(f) for f in FEATURES if f != "loan_amount"))
    combined = held.join(attributes, "customer_id").groupBy("quarter", *FEATURES).agg(F.sum("n").alias("n"))
    places = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("band")) for f in FEATURES)))
    counts = combined.select("quarter", "n", places.alias("place")).groupBy("place.feature", "quarter", "place.band").agg(F.sum("n").alias("n"))
    mixes = counts.groupBy("feature", "quarter").agg(
        F.sum("n").alias("loans"), F.map_from_entries(F.collect_list(F.struct("band", "n"))).alias("now")
    )
    baseline = F.first(F.when(F.col("quarter") == "", F.col("now")), ignorenulls=True).over(Window.partitionBy("feature"))
    compared = mixes.withColumn("then", baseline).where("quarter != ''")
    return compared.select("feature", "quarter", "loans", stability_index("now", "then").alias("stability_index")).orderBy("feature", "quarter")


def population_stability_job(spark: SparkSession, folder: str, baseline_year: int = 2022, as_of: dt.date = AS_OF) -> DataFrame:
    book = Book(spark, folder)
    loans = book.loans("customer_id", "loan_amount", "disbursement_date")
    return population_stability(loans, book.customers("cibil_score", "age", "annual_income"), baseline_year, as_of)
