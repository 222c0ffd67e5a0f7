"""Write a tiny investigation book from hand-written rows.

The rows are made up for the tests: every column has a plain default, and a
test overrides only the columns its case is about.
"""

import datetime as dt
from loanlens.sources.tables import SCHEMAS, table_path

D = dt.date
LOAN = dict(customer_id=1, institution_id=1, loan_amount=100000.0, interest_rate=10.0, disbursement_date=D(2023, 1, 15),
            application_date=D(2023, 1, 1), maturity_date=D(2026, 1, 15), loan_status="Active", default_date=None,
            loan_purpose="Tuition", program_type="Domestic")
CUSTOMER = dict(full_name="Test Borrower", gender="Female", age=30, city_id=1, annual_income=500000.0, income_bracket="Medium",
                cibil_score=700, employment_type="Salaried", customer_since=D(2022, 1, 1), status="Active", campaign_flag="No")
INSTITUTION = dict(institution_name="Test Institute", institution_type="Engineering", accreditation_grade="A",
                   placement_rate=80.0, established_year=2000, tier="Tier1")

def write_book(spark, folder, loans, customers, institutions=None, cities=None, states=None):
    """Write the five tables to ``folder``; ids are 1, 2, ... in list order."""
    tables = {
        "loans": [{**LOAN, "loan_id": i + 1, **r} for i, r in enumerate(loans)],
        "customers": [{**CUSTOMER, "customer_id": i + 1, **r} for i, r in enumerate(customers)],
        "institutions": [{**INSTITUTION, "institution_id": i + 1, **r} for i, r in enumerate(institutions or [{}])],
        "dim_city": cities or [dict(city_id=1, city_name="Testpur", state_id=1, tier_classification="Tier1")],
        "dim_state": states or [dict(state_id=1, state_name="Teststate", region="North")],
    }
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(table_path(folder, name))
    return folder
