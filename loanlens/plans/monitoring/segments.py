"""Segments of similar borrowers, learned from the book."""

from __future__ import annotations

import uuid

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import count_where
from loanlens.operators.statistics import fetch_one
from loanlens.plans.trends.reports import defaulted
from loanlens.session import ensure_checkpoint_dir
from loanlens.sources import catalog
from loanlens.sources.book import Book

SEGMENT_SCHEMA = "customer_segments"
FEATURES = ("age", "annual_income", "cibil_score", "log_loans")
#: Starts of the search; the best end counts.
STARTS = 6


def borrowers(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Each customer with a loan: the features, their number of loans and of defaults."""
    per = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("loans"), count_where(defaulted()).alias("defaults"))
    return customers.join(per, "customer_id").withColumn("log_loans", F.log1p("loans"))


def standardised(rows: DataFrame) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """``rows`` with ``features`` of mean 0 and deviation 1, and the mean and deviation of each; one without spread is 0."""
    found = fetch_one(rows.agg(*(f(F.col(c).cast("double")) for c in FEATURES for f in (F.avg, F.stddev_pop))))
    scale = {c: (found[2 * i] or 0.0, found[2 * i + 1] or 0.0) for i, c in enumerate(FEATURES)}
    values = [F.coalesce((F.col(c) - mean) / spread, F.lit(0.0)) if spread > 0 else F.lit(0.0) for c, (mean, spread) in scale.items()]
    return rows.withColumn("features", array_to_vector(F.array(*values))), scale


def learn(points: DataFrame, k: int) -> KMeansModel:
    """The best of several searches for ``k`` centres, each from other starting points."""
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, initSteps=5).fit(points) for seed in range(STARTS)]
    return min(models, key=lambda m: m.summary.trainingCost)


def customer_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The segment, from 1 to ``k`` by mean income, of each customer with a loan.

    Saves the model, from whose folder later borrowers can be assigned, and the
    table ``segment_report`` with each segment's size, mean features and default
    rate, the model's folder and number for it, and how features are scaled.
    """
    ensure_checkpoint_dir(spark)
    b = Book(spark, folder)
    rows = borrowers(b.customers("age", "annual_income", "cibil_score"), b.loans("customer_id", "loan_status"))
    # In a fixed order, so that the searches start alike whatever order the rows came in.
    points, scale = standardised(rows.orderBy("customer_id").checkpoint())
    catalog.ensure_schema(spark, SEGMENT_SCHEMA)
    if points.isEmpty():
        return points.select("customer_id", F.lit(1).cast("long").alias("segment"))
    model = learn(points, k)
    home = f"{catalog.location(spark, SEGMENT_SCHEMA)}/model-{uuid.uuid4().hex}"
    model.write().save(home)
    placed = model.transform(points)
    sizes = placed.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("borrowers"), *(F.avg(c).alias(f"mean_{c}") for c in FEATURES), (F.sum("defaults") / F.sum("loans")).alias("default_rate")
    )
    # At most k rows.
    ordered = sorted(sizes.collect(), key=lambda r: (r["mean_annual_income"], r["prediction"]))
    report = [(i, home, r["prediction"], *r[1:]) for i, r in enumerate(ordered, 1)]
    names = ["segment long", "model_path string", "prediction int", "borrowers long", *(f"mean_{c} double" for c in FEATURES), "default_rate double"]
    scales = F.create_map(*(F.lit(x) for c, (mean, spread) in scale.items() for x in (c, f"{mean!r} {spread!r}")))
    catalog.save(spark.createDataFrame(report, ", ".join(names)).withColumn("scaling", scales), SEGMENT_SCHEMA, "segment_report")
    numbers = F.create_map(*(F.lit(x) for r in report for x in (r[2], r[0])))
    return catalog.save(placed.select("customer_id", numbers[F.col("prediction")].cast("long").alias("segment")), SEGMENT_SCHEMA, "segments")
