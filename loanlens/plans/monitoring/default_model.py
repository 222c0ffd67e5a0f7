"""Learn default risk from past loans and score newer ones.

Every input is a category known at disbursement: numbers are cut into narrow
steps, and a missing value is a category of its own.  So no loan drops for a
NULL, an outlier cannot pull the others' scores, and a value that training
never saw leaves the remaining inputs to decide.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import ensure_checkpoint_dir
from loanlens.sources import catalog
from loanlens.sources.book import Book

CUT, AS_OF = dt.date(2024, 1, 1), dt.date(2024, 7, 15)
MODEL_SCHEMA = "default_risk"


def steps(value: Column, width: float, low: float, high: float) -> Column:
    """The step of ``width`` that holds a value; values beyond the ends belong to the outer steps."""
    return F.floor(F.least(F.greatest(value, F.lit(low)), F.lit(high)) / width)


def inputs() -> dict[str, Column]:
    income, amount = F.col("annual_income"), F.col("loan_amount")
    return {
        "score": steps(F.col("cibil_score"), 25, 300, 900),
        "age_step": steps(F.col("age"), 5, 15, 80),
        "income": steps(F.log2(F.greatest(income, F.lit(1.0))), 0.5, 14, 24),
        "amount": steps(F.log2(F.greatest(amount, F.lit(1.0))), 0.5, 14, 24),
        "burden": steps(F.try_divide(amount, income), 0.25, 0, 5),
        "rate": steps(F.col("interest_rate"), 1, 0, 30),
        "placement": steps(F.col("placement_rate"), 10, 0, 100),
        "employment": F.col("employment_type"),
        "city_tier": F.col("tier_classification"),
        "institution": F.col("institution_type"),
        "grade": F.col("accreditation_grade"),
        "purpose": F.col("loan_purpose"),
        "program": F.col("program_type"),
    }


def examples(loans: DataFrame, customers: DataFrame, cities: DataFrame, institutions: DataFrame) -> DataFrame:
    """Each loan with its inputs as text and ``label`` 1 if it defaulted; loans without a match drop."""
    rows = loans.join(customers, "customer_id").join(cities, "city_id").join(institutions, "institution_id")
    known = [F.coalesce(c.cast("string"), F.lit("missing")).alias(n) for n, c in inputs().items()]
    label = F.coalesce(F.col("loan_status") == "Defaulted", F.lit(False)).cast("double").alias("label")
    return rows.select("loan_id", "disbursement_date", label, *known)


def train(past: DataFrame) -> PipelineModel:
    """A logistic regression over the inputs of ``past`` loans; there must be at least one."""
    texts = ", ".join(f"concat_ws('=', '{n}', {n})" for n in inputs())
    facts = SQLTransformer(statement=f"SELECT *, array({texts}) AS facts FROM __THIS__")
    # A few hundred values at most: all inputs are categories.
    seen = sorted(r[0] for r in facts.transform(past).select(F.explode("facts")).distinct().collect())
    flags = CountVectorizerModel.from_vocabulary(seen, inputCol="facts", outputCol="features")
    encoder = PipelineModel([facts, flags])
    # The regression reads its rows more than once; they are encoded once.
    known = encoder.transform(past).select("label", "features").persist()
    regression = LogisticRegression(regParam=0.001, maxIter=50).fit(known)
    known.unpersist()
    return PipelineModel([*encoder.stages, regression])


def ranking_report(scored: DataFrame, model_path: str) -> DataFrame:
    """One row: how well the probabilities rank and match the defaults seen so far."""
    area = BinaryClassificationEvaluator(rawPredictionCol="default_probability", numBins=0).evaluate(scored)
    return scored.agg(
        F.lit(model_path).alias("model_path"),
        F.count("*").alias("scored_loans"),
        F.lit(area).alias("area_under_roc"),
        F.avg("default_probability").alias("mean_probability"),
        F.avg("label").alias("default_rate"),
    )


def score(model: PipelineModel, loans: DataFrame) -> DataFrame:
    return model.transform(loans).select("loan_id", "label", vector_to_array("probability")[1].alias("default_probability"))


def default_risk_model(spark: SparkSession, folder: str, cut: dt.date = CUT, as_of: dt.date = AS_OF) -> DataFrame:
    """Probability of default of each loan disbursed from ``cut`` to ``as_of``, learned from earlier loans.

    Saves the model, and names its folder in the table ``model_report`` beside
    its ranking quality.  Load it with ``PipelineModel.load`` and call ``score``.
    """
    ensure_checkpoint_dir(spark)
    book = Book(spark, folder)
    loans = book.loans("customer_id", "institution_id", "loan_amount", "interest_rate", "disbursement_date", "loan_status", "loan_purpose", "program_type")
    rows = examples(
        loans.where(F.col("disbursement_date") <= F.lit(as_of)),
        book.customers("city_id", "age", "annual_income", "cibil_score", "employment_type"),
        book.table("dim_city", ["city_id", "tier_classification"]),
        book.table("institutions", ["institution_id", "institution_type", "accreditation_grade", "placement_rate"]),
    ).checkpoint()
    day = F.col("disbursement_date")
    model = train(rows.where(day < F.lit(cut)))
    catalog.ensure_schema(spark, MODEL_SCHEMA)
    home = f"{catalog.location(spark, MODEL_SCHEMA)}/model-{uuid.uuid4().hex}"
    model.write().save(home)
    scored = catalog.save(score(model, rows.where(day >= F.lit(cut))), MODEL_SCHEMA, "scored_loans")
    catalog.save(ranking_report(scored, home), MODEL_SCHEMA, "model_report")
    return scored.select("loan_id", "default_probability")
