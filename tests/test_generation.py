import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.plans import query_sql
from loanlens.plans.quality.checks import loan_book_audit
from loanlens.plans.setup import jobs
from loanlens.sources import faults, synthetic
from loanlens.sources.tables import read_table
from tests.conftest import sf_dir
from tests.oracle import compare

N = 100_000


CASES = [
    ("score_default_probability", jobs.score_default_probability),
    ("tag_campaign_cohort", jobs.tag_campaign_cohort),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job):
    folder = sf_dir(scale)
    ok, why = compare(job(spark, folder), query_sql(name), folder, False)
    assert ok, why


@pytest.fixture(scope="module")
def cities(spark):
    return read_table(spark, sf_dir("sf0.01"), "dim_city")


@pytest.fixture(scope="module")
def customers(spark, cities):
    return synthetic.customers(spark, N, cities).cache()


def share(df, col, value):
    return df.where(F.col(col) == value).count() / df.count()


def test_customer_ranges_and_shares(customers):
    c = customers
    assert c.count() == N and c.select("customer_id").distinct().count() == N
    for bracket, (lo, hi) in synthetic.INCOME_RANGE.items():
        r = c.where(F.col("income_bracket") == bracket).agg(F.min("annual_income"), F.max("annual_income")).first()
        assert lo <= r[0] and r[1] <= hi
    r = c.agg(F.min("cibil_score"), F.max("cibil_score")).first()
    assert 300 <= r[0] and r[1] <= 900
    for value, weight in synthetic.INCOME_BRACKETS:
        assert abs(share(c, "income_bracket", value) - weight / 100) < 0.01
    for value, weight in synthetic.EMPLOYMENT:
        assert abs(share(c, "employment_type", value) - weight / 100) < 0.01
    s = c.where(F.col("employment_type") == "Student").agg(F.min("age"), F.max("age")).first()
    assert (s[0], s[1]) == (18, 25)
    tiers = c.join(read_table(c.sparkSession, sf_dir("sf0.01"), "dim_city"), "city_id")
    for value, weight in synthetic.TIER_SHARES:
        assert abs(share(tiers, "tier_classification", value) - weight / 100) < 0.01
    since = c.agg(F.min("customer_since"), F.max("customer_since")).first()
    assert since[0] >= dt.date(2019, 7, 15) and since[1] <= dt.date(2024, 7, 15)
    flagged = c.where(F.col("campaign_flag").isNotNull())
    assert flagged.where((F.date_format("customer_since", "yyyy-MM") != "2023-05") | (F.col("cibil_score") >= 620)).count() == 0


def test_same_rows_whatever_the_partitioning(spark, cities):
    a = synthetic.customers(spark, 3000, cities, partitions=3)
    b = synthetic.customers(spark, 3000, cities, partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loans_follow_the_model(spark, customers, cities):
    inst = read_table(spark, sf_dir("sf0.01"), "institutions")
    base = synthetic.loans(spark, N, customers, inst)
    loans = jobs.scored_loans(base, customers, cities, inst).cache()
    assert loans.count() == N
    assert loans.where((F.col("institution_id") == 17) & (F.col("loan_status") == "Defaulted")).count() == 0
    assert loans.where((F.col("loan_status") == "Defaulted") != F.col("default_date").isNotNull()).count() == 0
    gap = F.datediff("default_date", "disbursement_date")
    assert loans.where(F.col("default_date").isNotNull() & ~gap.between(90, 365)).count() == 0
    app = F.datediff("disbursement_date", "application_date")
    assert loans.where(~app.between(15, 60)).count() == 0
    r = loans.agg(F.min("disbursement_date"), F.max("disbursement_date")).first()
    assert r[0] >= dt.date(2022, 1, 1) and r[1] <= dt.date(2024, 6, 30)
    mean_p = loans.agg(F.avg("default_probability")).first()[0]
    assert abs(share(loans, "loan_status", "Defaulted") - mean_p) < 0.01
    assert abs(share(loans, "loan_status", "Overdue") - 0.08) < 0.01
    assert abs(share(loans, "loan_status", "Closed") - 0.17) < 0.01
    for value, weight in synthetic.PURPOSES:
        assert abs(share(loans, "loan_purpose", value) - weight / 100) < 0.01
    intl = loans.where(F.col("program_type") == "International").count()
    assert 250 < intl < 410


def test_weighted_choice_is_fixed_by_key_and_salt(spark):
    folder = sf_dir("sf0.01")
    a = jobs.gen_weighted_choice(spark, folder, salt=1)
    b = jobs.gen_weighted_choice(spark, folder, salt=1).repartition(5)
    c = jobs.gen_weighted_choice(spark, folder, salt=2)
    assert a.exceptAll(b).count() == 0
    assert a.join(c, "loan_id").where(a.value != c.value).count() > 0
    zero = jobs.gen_weighted_choice(spark, folder, values=("a", "b"), weights=(0, 1))
    assert zero.where(F.col("value") == "a").count() == 0


def test_null_faults_hit_only_early_customers(customers):
    blanked = faults.null_faults(customers)
    joined = blanked.alias("b").join(customers.alias("c"), "customer_id")
    changed = joined.where(F.col("b.employment_type").isNull())
    assert changed.where(F.col("c.customer_since") >= dt.date(2022, 7, 1)).count() == 0
    early = joined.where(F.col("c.customer_since") < dt.date(2022, 7, 1)).count()
    assert abs(changed.count() / early - 0.35) < 0.01


def test_investigation_setup_plants_every_fault(spark):
    out = jobs.investigation_setup(spark, sf_dir("sf0.01"), schema="gen_check", n_customers=3000, n_loans=5000)
    rows = {r.table_name: r for r in out.collect()}
    assert all(r.status == "PASS" and r.schema_name == "gen_check" for r in rows.values())
    assert rows["customers"].row_count == 3000 and rows["loans"].row_count == 5000
    t = lambda name: spark.table(f"gen_check.{name}")
    audit = {r.rule_name: r for r in loan_book_audit(t("institutions"), t("customers"), t("loans")).collect()}
    assert audit["placement_out_of_range"].sample_ids == [50]
    assert audit["score_out_of_range"].sample_ids == [88, 567, 1204, 2050, 2899]
    assert audit["income_not_positive"].sample_ids == [333, 1777, 2500]
    assert audit["negative_amount"].sample_ids == [47, 1823]
    assert set(audit["disbursement_after_as_of"].sample_ids) == {55, 666, 1111}
    assert {188, 777, 1456} <= set(audit["maturity_before_disbursement"].sample_ids)
    assert audit["employment_missing"].violations > 0
    first = t("loans").collect()
    jobs.investigation_setup(spark, sf_dir("sf0.01"), schema="gen_check", n_customers=3000, n_loans=5000)
    assert sorted(first) == sorted(t("loans").collect())


def test_date_faults_swap_the_expected_number(spark):
    loans = read_table(spark, sf_dir("sf0.1"), "loans").dropDuplicates(["loan_id"])
    n = loans.count()
    _, changes = faults.date_faults(loans)
    swapped = changes.where(F.col("fault") == "swapped_dates").count()
    assert swapped == n * 82 // 500000


def test_tutorial_setup_sizes_are_exact(spark):
    rows = jobs.tutorial_setup(spark, sf_dir("sf0.01"), schema="tut_check", n=2000).collect()
    assert all(r.status == "PASS" for r in rows)
    loans = spark.table("loans")
    assert loans.count() == 2000
    bad = loans.where((F.col("loan_status") == "Defaulted") != F.col("default_date").isNotNull()).count()
    assert bad == 0
    assert spark.table("customers").select("full_name").distinct().count() <= 100


def _by_borrower(rows):
    out = {}
    for r in rows:
        out.setdefault(r.customer_id, []).append(r)
    return out


def test_generated_tutorial_loans_follow_their_rules(spark):
    folder = sf_dir("sf0.01")
    want = read_table(spark, folder, "tutorial_loans").count()
    rows = jobs.gen_tutorial_book(spark, folder).collect()
    assert len(rows) == want
    assert len({r.loan_id for r in rows}) == want
    assert all(1 <= r.customer_id <= want for r in rows)
    states = {r.state_id: r.state_name for r in read_table(spark, folder, "tutorial_states").collect()}
    cities = {r.city_id: (r.city_name, states[r.state_id]) for r in read_table(spark, folder, "tutorial_cities").collect()}
    assert {(r.city_id, (r.city_name, r.state_name)) for r in rows} == set(cities.items())
    assert all(len({(r.city_id, r.full_name) for r in own}) == 1 for own in _by_borrower(rows).values())
    assert all(50_000 <= r.loan_amount <= 2_000_000 for r in rows)
    assert all(r.tenure_months in synthetic.TENURES for r in rows)
    # The instalment is the amount spread evenly over the tenure, to the paisa.
    assert all(abs(r.monthly_emi - r.loan_amount / r.tenure_months) <= 0.005 + 1e-9 for r in rows)
    assert all((r.loan_status == "Defaulted") == (r.default_date is not None) for r in rows)
    assert all(r.default_date is None or r.default_date > r.disbursement_date for r in rows)
    shares = {s: sum(r.loan_status == s for r in rows) / want for s, _ in synthetic.TUTORIAL_STATUS}
    for s, w in synthetic.TUTORIAL_STATUS:
        assert abs(shares[s] - w / 100) < 0.03, s


def test_generated_tutorial_loans_do_not_depend_on_partitioning(spark):
    folder = sf_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            runs.append(sorted(map(tuple, jobs.gen_tutorial_book(spark, folder, n=3000).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[1]
