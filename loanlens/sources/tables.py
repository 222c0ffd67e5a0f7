"""Declared schemas of the two loan books and readers for them.

Tables are read with declared types, never inferred ones, so a column that
happens to be all NULL (``campaign_flag`` in a small book) keeps its type.
A book lives in one folder with one Parquet dataset per table,
``<folder>/<table>.parquet``; every reader takes that folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _DT, _B = T.LongType(), T.StringType(), T.DoubleType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Investigation book: education loans with a default model and faults.
    "dim_state": _schema(("state_id", _L), ("state_name", _S), ("region", _S)),
    "dim_city": _schema(
        ("city_id", _L), ("city_name", _S), ("state_id", _L), ("tier_classification", _S)
    ),
    "institutions": _schema(
        ("institution_id", _L),
        ("institution_name", _S),
        ("institution_type", _S),
        ("accreditation_grade", _S),
        ("placement_rate", _D),
        ("established_year", _L),
        ("tier", _S),
    ),
    "customers": _schema(
        ("customer_id", _L),
        ("full_name", _S),
        ("gender", _S),
        ("age", _L),
        ("city_id", _L),
        ("annual_income", _D),
        ("income_bracket", _S),
        ("cibil_score", _L),
        ("employment_type", _S),
        ("customer_since", _DT),
        ("status", _S),
        ("campaign_flag", _S),
    ),
    "loans": _schema(
        ("loan_id", _L),
        ("customer_id", _L),
        ("institution_id", _L),
        ("loan_amount", _D),
        ("interest_rate", _D),
        ("disbursement_date", _DT),
        ("application_date", _DT),
        ("maturity_date", _DT),
        ("loan_status", _S),
        ("default_date", _DT),
        ("loan_purpose", _S),
        ("program_type", _S),
    ),
    "loan_currencies": _schema(("loan_id", _L), ("currency", _S)),
    "exchange_rates": _schema(("rate_date", _DT), ("rupees_per_dollar", _D)),
    # Tutorial book: retail loans, dates kept as ISO text.
    "tutorial_states": _schema(("state_id", _L), ("state_name", _S)),
    "tutorial_cities": _schema(("city_id", _L), ("city_name", _S), ("state_id", _L)),
    "tutorial_customers": _schema(
        ("customer_id", _L),
        ("full_name", _S),
        ("gender", _S),
        ("age", _L),
        ("city_id", _L),
        ("annual_income", _L),
        ("income_bracket", _S),
        ("cibil_score", _L),
        ("employment_type", _S),
        ("customer_since", _S),
        ("status", _S),
        ("campaign_flag", _B),
    ),
    "tutorial_loans": _schema(
        ("loan_id", _L),
        ("customer_id", _L),
        ("loan_amount", _L),
        ("loan_type", _S),
        ("tenure_months", _L),
        ("monthly_emi", _D),
        ("disbursement_date", _S),
        ("loan_status", _S),
        ("default_date", _S),
        ("source_channel", _S),
    ),
    "tutorial_repayments": _schema(
        ("payment_id", _L),
        ("loan_id", _L),
        ("payment_date", _DT),
        ("amount_paid", _D),
    ),
}

INVESTIGATION_TABLES = ("dim_state", "dim_city", "institutions", "customers", "loans")
TUTORIAL_TABLES = ("tutorial_states", "tutorial_cities", "tutorial_customers", "tutorial_loans")
ALL_TABLES = INVESTIGATION_TABLES + TUTORIAL_TABLES

# Key of each table whose repeated rows are re-delivered copies.
COPY_KEYS = {"customers": "customer_id", "loans": "loan_id", "tutorial_repayments": "payment_id"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a book folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_book(spark: SparkSession, folder: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    """Lazily read several tables of a book folder, keyed by table name."""
    return {n: read_table(spark, folder, n) for n in names}


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``: repeated keys are re-delivered copies.

    Planned as an aggregate on the key with partial aggregation before the
    shuffle, so only the columns the caller later uses are moved.
    """
    return df.dropDuplicates([key])


def loans(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct investigation loans (copies collapsed)."""
    return distinct_rows(read_table(spark, folder, "loans"), "loan_id")


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct investigation customers (copies collapsed)."""
    return distinct_rows(read_table(spark, folder, "customers"), "customer_id")
