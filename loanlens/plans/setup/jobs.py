"""Jobs that build, score and fault loan books, and the two setup pipelines.

The single steps work on the book found in ``folder``; the two setup pipelines
build books of a given size over its dimensions.  Writes go to the session
catalog, one schema per job, replacing the job's earlier tables, so a rerun
after a failure gives identical tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import draws as D
from loanlens.session import ensure_checkpoint_dir
from loanlens.sources import catalog, faults, synthetic
from loanlens.sources.book import Book
from loanlens.sources.tables import INVESTIGATION_TABLES, read_table

log = logging.getLogger(__name__)

GEN_SCHEMA = "loan_book_gen"
DIMENSION_SCHEMA = "loan_book_dimensions"
VALUE_FAULT_SCHEMA = "loan_book_value_faults"
DATE_FAULT_SCHEMA = "loan_book_date_faults"
NULL_FAULT_SCHEMA = "loan_book_null_faults"
TUTORIAL_SCHEMA = "tutorial_book_gen"

CUSTOMER_COLUMNS = (
    "customer_id", "full_name", "gender", "age", "city_id", "annual_income", "income_bracket",
    "cibil_score", "employment_type", "customer_since", "status", "campaign_flag",
)
LOAN_COLUMNS = (
    "loan_id", "customer_id", "institution_id", "loan_amount", "interest_rate", "disbursement_date",
    "application_date", "maturity_date", "loan_status", "default_date", "loan_purpose", "program_type",
)


def _distinct_count(df: DataFrame, key: str) -> int:
    return df.select(key).distinct().count()


def _typed(df: DataFrame, columns) -> DataFrame:
    from loanlens.sources.tables import SCHEMAS

    name = "customers" if "full_name" in columns else "loans"
    types = {f.name: f.dataType for f in SCHEMAS[name].fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


def scored_loans(loans: DataFrame, customers: DataFrame, cities: DataFrame, institutions: DataFrame,
                 seed: int = synthetic.SEED) -> DataFrame:
    """Loans with default probability, status and default date from the model."""
    p = synthetic.default_probability(loans, customers, cities, institutions)
    return synthetic.assign_status(p, seed)


# Building blocks over a book folder --------------------------------------------------------


def gen_dimensions(spark: SparkSession, folder: str, schema: str = DIMENSION_SCHEMA) -> DataFrame:
    """Cities in three tiers over the given states, and institutions with one partner.

    Writes dim_state unchanged, dim_city (45 rows) and institutions (50 rows,
    institution 50 with its impossible placement rate); returns the cities
    with their state name and region.
    """
    states = read_table(spark, folder, "dim_state")
    city_rows = synthetic.cities(states)
    inst = faults.placement_fault(synthetic.institutions(spark))
    catalog.ensure_schema(spark, schema, "Generated investigation book")
    catalog.save(states, schema, "dim_state")
    written = catalog.save(city_rows.select("city_id", "city_name", "state_id", "tier_classification"), schema, "dim_city")
    catalog.save(inst, schema, "institutions")
    return written.join(states.select("state_id", "state_name", "region"), "state_id").select(
        "city_id", "city_name", "state_id", "state_name", "region", "tier_classification"
    )


def gen_customers(spark: SparkSession, folder: str, n: int | None = None, seed: int = synthetic.SEED,
                  as_of: dt.date = synthetic.AS_OF) -> DataFrame:
    """``n`` generated customers, by default as many as the folder's book has, over its cities."""
    b = Book(spark, folder)
    n = n or _distinct_count(b.raw("customers"), "customer_id")
    return _typed(synthetic.customers(spark, n, b.raw("dim_city"), seed, as_of), CUSTOMER_COLUMNS)


def gen_loans(spark: SparkSession, folder: str, n: int | None = None, seed: int = synthetic.SEED) -> DataFrame:
    """``n`` generated loans, by default as many as the folder's book has, for its existing customers."""
    b = Book(spark, folder)
    n = n or _distinct_count(b.raw("loans"), "loan_id")
    people = b.customers("income_bracket", "city_id", "campaign_flag")
    inst = b.raw("institutions")
    base = synthetic.loans(spark, n, people, inst, seed)
    return _typed(scored_loans(base, people, b.raw("dim_city"), inst, seed), LOAN_COLUMNS)


def gen_weighted_choice(spark: SparkSession, folder: str, seed: int = synthetic.SEED, salt: int = 1,
                        values=tuple(p for p, _ in synthetic.PURPOSES),
                        weights=tuple(w for _, w in synthetic.PURPOSES)) -> DataFrame:
    """A weighted value per distinct loan, fixed by loan id and salt."""
    ids = Book(spark, folder).raw("loans").select("loan_id").distinct()
    return ids.select("loan_id", D.weighted_choice("loan_id", seed, salt, values, weights).alias("value"))


def tag_campaign_cohort(spark: SparkSession, folder: str, month: str = synthetic.CAMPAIGN_MONTH,
                        max_score: int = synthetic.CAMPAIGN_MAX_SCORE, label: str = synthetic.CAMPAIGN_LABEL) -> DataFrame:
    """Campaign flag of each distinct customer."""
    c = Book(spark, folder).customers("customer_since", "cibil_score")
    return c.select("customer_id", "customer_since", "cibil_score", synthetic.tag_campaign(c, month, max_score, label).alias("campaign_flag"))


def score_default_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Default probability of each distinct loan from the model."""
    b = Book(spark, folder)
    p = synthetic.default_probability(
        b.loans("customer_id", "institution_id", "disbursement_date"),
        b.customers("city_id", "income_bracket", "campaign_flag"),
        b.raw("dim_city"),
        b.raw("institutions"),
    )
    return p.select("loan_id", "default_probability")


def assign_loan_status(spark: SparkSession, folder: str, seed: int = synthetic.SEED) -> DataFrame:
    """Status and default date drawn for each distinct loan from its probability."""
    b = Book(spark, folder)
    s = scored_loans(
        b.loans("customer_id", "institution_id", "disbursement_date"),
        b.customers("city_id", "income_bracket", "campaign_flag"),
        b.raw("dim_city"),
        b.raw("institutions"),
        seed,
    )
    return s.select("loan_id", "default_probability", "loan_status", "default_date")


def inject_value_faults(spark: SparkSession, folder: str, schema: str = VALUE_FAULT_SCHEMA) -> DataFrame:
    """Plant the value faults in the folder's book, write the faulted tables, list the changes."""
    b = Book(spark, folder)
    inst, cust, loans, changes = faults.value_faults(b.raw("institutions"), b.raw("customers"), b.raw("loans"))
    catalog.ensure_schema(spark, schema, "Generated investigation book")
    for name, df in (("institutions", inst), ("customers", cust), ("loans", loans)):
        catalog.save(df, schema, name)
    return changes


def inject_date_faults(spark: SparkSession, folder: str, schema: str = DATE_FAULT_SCHEMA,
                       as_of: dt.date = synthetic.AS_OF, seed: int = synthetic.SEED) -> DataFrame:
    """Plant the date faults in the folder's distinct loans, write them, list the changes."""
    loans, changes = faults.date_faults(Book(spark, folder).loans(*LOAN_COLUMNS[1:]), as_of, seed)
    catalog.ensure_schema(spark, schema, "Generated investigation book")
    written = catalog.save(loans, schema, "loans")
    ids = changes.select("loan_id", "fault")
    return written.join(ids, "loan_id").select("loan_id", "fault", "disbursement_date", "application_date", "maturity_date")


def inject_nulls(spark: SparkSession, folder: str, schema: str = NULL_FAULT_SCHEMA, seed: int = synthetic.SEED) -> DataFrame:
    """Blank employment types of early customers, write the table, return the result."""
    c = faults.null_faults(Book(spark, folder).customers(*CUSTOMER_COLUMNS[1:]), seed=seed)
    catalog.ensure_schema(spark, schema, "Generated investigation book")
    written = catalog.save(c, schema, "customers")
    return written.select("customer_id", "customer_since", "employment_type")


# Setup pipelines ----------------------------------------------------------------------------


def _ready_rows(spark: SparkSession, schema: str, expected: list[tuple[str, int]], exact: bool) -> DataFrame:
    rows = []
    for name, want in expected:
        try:
            n = spark.table(catalog.qualified(schema, name)).count()
        except (PySparkException, Py4JJavaError):  # missing or unreadable
            rows.append((name, want, 0, "FAIL"))
            continue
        ok = n == want if exact else n >= want
        rows.append((name, want, n, "PASS" if ok else ("FAIL" if exact else "WARN")))
    return spark.createDataFrame(rows, "table_name string, expected_rows bigint, row_count bigint, status string")


def build_investigation_book(spark: SparkSession, states: DataFrame, cities: DataFrame, institutions: DataFrame,
                             n_customers: int, n_loans: int, seed: int = synthetic.SEED,
                             as_of: dt.date = synthetic.AS_OF) -> dict[str, DataFrame]:
    """The five tables: customers and loans generated, scored before faults, then faulted.

    The scored loans are checkpointed once: the date faults count and rank
    them before the table is written, and each of those reads would
    otherwise generate the loans again, joins to borrowers and schools
    included.  Customers are plain hash expressions over a range and are
    cheaper to recompute than to store.
    """
    ensure_checkpoint_dir(spark)
    clean_customers = synthetic.customers(spark, n_customers, cities, seed, as_of)
    base = synthetic.loans(spark, n_loans, clean_customers, institutions, seed)
    scored = scored_loans(base, clean_customers, cities, institutions, seed).checkpoint(eager=True)
    inst, cust, loans, _ = faults.value_faults(institutions, clean_customers, scored)
    loans, _ = faults.date_faults(loans, as_of, seed)
    cust = faults.null_faults(cust, seed=seed)
    return {
        "dim_state": states,
        "dim_city": cities,
        "institutions": inst,
        "customers": _typed(cust, CUSTOMER_COLUMNS),
        "loans": _typed(loans, LOAN_COLUMNS),
    }


def investigation_setup(spark: SparkSession, folder: str, schema: str = GEN_SCHEMA,
                        n_customers: int = 100_000, n_loans: int = 500_000,
                        seed: int = synthetic.SEED, as_of: dt.date = synthetic.AS_OF) -> DataFrame:
    """Build the investigation book over the folder's dimensions, write it and report readiness."""
    b = Book(spark, folder)
    states, cities, inst = b.raw("dim_state"), b.raw("dim_city"), b.raw("institutions")
    catalog.ensure_schema(spark, schema, "Generated investigation book")
    catalog.forget(spark, schema, INVESTIGATION_TABLES)
    tables = build_investigation_book(spark, states, cities, inst, n_customers, n_loans, seed, as_of)
    for name in INVESTIGATION_TABLES:
        catalog.save(tables[name], schema, name)
    expected = [("dim_state", states.count()), ("dim_city", cities.count()), ("institutions", inst.count()),
                ("customers", n_customers), ("loans", n_loans)]
    return _ready_rows(spark, schema, expected, exact=False).select(F.lit(schema).alias("schema_name"), "*")


def gen_tutorial_book(spark: SparkSession, folder: str, n: int | None = None,
                      seed: int = synthetic.SEED, as_of: dt.date = synthetic.AS_OF) -> DataFrame:
    """A generated tutorial book as one table: each loan with its borrower and the city and state they live in.

    There are as many loans, and as many borrowers to draw from, as the folder
    has tutorial loans; borrowers are spread evenly over the folder's cities.
    Nothing is written; :func:`tutorial_setup` writes the whole book.
    """
    n = n or read_table(spark, folder, "tutorial_loans").count()
    cities = read_table(spark, folder, "tutorial_cities")
    people, book_loans = synthetic.tutorial_book(spark, n, cities, seed, as_of)
    places = cities.join(read_table(spark, folder, "tutorial_states"), "state_id").select("city_id", "city_name", "state_name")
    borrowers = people.select("customer_id", "full_name", "employment_type", "income_bracket", "cibil_score", "city_id").join(places, "city_id")
    return book_loans.join(borrowers, "customer_id").select(*book_loans.columns, *(c for c in borrowers.columns if c != "customer_id"))


def tutorial_setup(spark: SparkSession, folder: str, schema: str = TUTORIAL_SCHEMA, n: int = 5000,
                   seed: int = synthetic.SEED, as_of: dt.date = synthetic.AS_OF) -> DataFrame:
    """Build the tutorial book over the folder's states and cities, write it, expose short names.

    ``n`` is the number of customers and of loans.  Sizes must match exactly.
    """
    states = read_table(spark, folder, "tutorial_states")
    city_rows = read_table(spark, folder, "tutorial_cities")
    names = ("tutorial_states", "tutorial_cities", "tutorial_customers", "tutorial_loans")
    catalog.ensure_schema(spark, schema, "Generated tutorial book")
    catalog.forget(spark, schema, names)
    people, book_loans = synthetic.tutorial_book(spark, n, city_rows, seed, as_of)
    written = {
        "states": catalog.save(states, schema, "tutorial_states"),
        "cities": catalog.save(city_rows, schema, "tutorial_cities"),
        "customers": catalog.save(people, schema, "tutorial_customers"),
        "loans": catalog.save(book_loans, schema, "tutorial_loans"),
    }
    catalog.register_views(written)
    for short, df in written.items():
        columns, rows, first = catalog.preview(df)
        log.info("%s: %d rows, columns %s, first rows %s", short, rows, columns, first)
    expected = [("tutorial_states", states.count()), ("tutorial_cities", city_rows.count()),
                ("tutorial_customers", n), ("tutorial_loans", n)]
    return _ready_rows(spark, schema, expected, exact=True)
