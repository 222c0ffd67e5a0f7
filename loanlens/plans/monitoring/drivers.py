"""What really drives defaults: each driver's effect with the others held equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import count_where
from loanlens.operators.statistics import fetch_one
from loanlens.plans.trends.reports import defaulted
from loanlens.session import ensure_checkpoint_dir
from loanlens.sources.book import Book

#: Each driver and the column that holds its values.
DRIVERS = {
    "city": "city_name", "income_bracket": "income_bracket", "institution_type": "institution_type", "campaign": "campaign_flag",
    "weekday": "weekday", "loan_purpose": "loan_purpose",
}


def combinations(loans: DataFrame, customers: DataFrame, cities: DataFrame, institutions: DataFrame) -> DataFrame:
    """Loans ``n`` and defaults ``d`` for each combination of driver values: as many rows for any number of loans."""
    named = loans.withColumn("weekday", F.date_format("disbursement_date", "EEEE")).join(institutions.select("institution_id", "institution_type"), "institution_id")
    per = named.groupBy("customer_id", "weekday", "loan_purpose", "institution_type").agg(F.count(F.lit(1)).alias("n"), count_where(defaulted()).alias("d"))
    placed = per.join(customers.select("customer_id", "city_id", "income_bracket", "campaign_flag"), "customer_id").join(cities.select("city_id", "city_name"), "city_id")
    return placed.groupBy(*DRIVERS.values()).agg(F.sum("n").alias("n"), F.sum("d").alias("d"))


def driver_effects(cells: DataFrame) -> dict[str, list[tuple[str | None, float]]]:
    """Each driver's values with their effect on the log-odds of default; the base goes under ''.

    Maximises the log-likelihood less half the sum of squared effects.  Spark's
    regression divides by the number of loans, hence its penalty of one over that.
    """
    names = list(DRIVERS.values())
    # A missing value is a value of its own and differs from every text.
    texts = cells.select("n", "d", *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("missing")).alias(c) for c in names))
    codes, flags = [f"{c}_code" for c in names], [f"{c}_flags" for c in names]
    indexer = StringIndexer(inputCols=names, outputCols=codes, stringOrderType="alphabetAsc").fit(texts)
    coded = indexer.transform(texts)
    coded = OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False).fit(coded).transform(coded)
    sides = F.inline(F.array(F.struct(F.lit(1.0).alias("label"), F.col("d").cast("double").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("d")).cast("double").alias("weight"))))
    rows = VectorAssembler(inputCols=flags, outputCol="features").transform(coded).select("features", "n", "d", sides).where("weight > 0")
    (size,) = fetch_one(cells.agg(F.sum("n")))
    model = LogisticRegression(weightCol="weight", regParam=1.0 / size, standardization=False, maxIter=500, tol=1e-12).fit(rows)
    found, at = {"": [(None, model.intercept)]}, 0
    for driver, labels in zip(DRIVERS, indexer.labelsArray, strict=True):
        found[driver] = [(label[1:] if label[0] == "=" else None, float(model.coefficients[at + k])) for k, label in enumerate(labels)]
        at += len(labels)
    return found


def adjusted_default_drivers(cells: DataFrame) -> DataFrame:
    """Default rate of each driver's values, as it is and with the other five drivers held equal.

    The adjusted rate is the mean modelled probability over all loans if each
    had this value and kept its other ones.  Without any default, or with
    nothing else, it is 0 or 100.
    """
    own = F.inline(F.array(*(F.struct(F.lit(d).alias("driver"), F.col(c).cast("string").alias("driver_value")) for d, c in DRIVERS.items())))
    plain = cells.select(own, "n", "d").groupBy("driver", "driver_value").agg(F.sum("n").alias("total_loans"), (100 * F.sum("d") / F.sum("n")).alias("default_rate_pct"))
    n, d = fetch_one(cells.agg(F.sum("n"), F.sum("d")))
    if not d or d == n:
        return plain.withColumn("adjusted_rate_pct", F.lit(100.0 if d else 0.0)).orderBy("driver", "driver_value")
    effects = driver_effects(cells)
    score, parts = F.lit(effects[""][0][1]), {}
    for driver, column in DRIVERS.items():
        part = F.lit(0.0)
        for value, effect in effects[driver]:
            part = F.when(F.col(column).cast("string").eqNullSafe(F.lit(value)), F.lit(effect)).otherwise(part)
        parts[driver] = part.alias(f"own_{driver}")
    scored = cells.select("n", *parts.values())
    for driver in DRIVERS:
        score = score + F.col(f"own_{driver}")
    others = [F.struct(F.lit(driver).alias("driver"), F.lit(value).cast("string").alias("driver_value"), (score - F.col(f"own_{driver}") + effect).alias("score"))
              for driver in DRIVERS for value, effect in effects[driver]]
    supposed = scored.select("n", F.inline(F.array(*others)))
    adjusted = supposed.groupBy("driver", "driver_value").agg((100 * F.sum(F.col("n") / (1 + F.exp(-F.col("score")))) / n).alias("adjusted_rate_pct"))
    same = plain["driver_value"].eqNullSafe(adjusted["driver_value"]) & (plain["driver"] == adjusted["driver"])
    return plain.join(adjusted, same).select(plain["driver"], plain["driver_value"], "total_loans", "default_rate_pct", "adjusted_rate_pct").orderBy("driver", "driver_value")


def adjusted_default_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    b = Book(spark, folder)
    loans = b.loans("customer_id", "institution_id", "disbursement_date", "loan_purpose", "loan_status")
    people = b.customers("city_id", "income_bracket", "campaign_flag")
    return adjusted_default_drivers(combinations(loans, people, b.raw("dim_city"), b.raw("institutions")).checkpoint())
