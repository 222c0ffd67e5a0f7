"""Planted data faults of the investigation book.

Faults are applied as column expressions keyed on ids, so every copy of a
repeated id changes alike and nothing else moves.  Each function returns the
faulted table and a DataFrame listing what changed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import draws as D
from loanlens.operators.ranking import global_rank
from loanlens.sources.synthetic import AS_OF, S_NULLS, S_SWAP, SEED

# Ids that carry the published value faults.
PLACEMENT_FAULT_INSTITUTION = 50  # placement rate 150
SCORE_FAULT_CUSTOMERS = (88, 567, 1204, 2050, 2899)  # credit score 999
NO_INCOME_CUSTOMERS = (333, 1777, 2500)  # salaried with no income
NEGATIVE_AMOUNT_LOANS = (47, 1823)  # principal negated
# Ids that carry the published date faults.
MATURITY_FAULT_LOANS = (188, 777, 1456)  # maturity 30 days before disbursement
FUTURE_FAULT_LOANS = (55, 666, 1111)  # disbursement 180 days after as-of
SWAPS_PER_LOAN = (82, 500_000)  # swapped application and disbursement dates
NULL_CUT = dt.date(2022, 7, 1)
NULL_SHARE = 0.35


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def placement_fault(institutions: DataFrame) -> DataFrame:
    """Institution 50 reports a placement rate of 150 percent."""
    bad = F.col("institution_id") == PLACEMENT_FAULT_INSTITUTION
    return institutions.withColumn("placement_rate", F.when(bad, F.lit(150.0)).otherwise(F.col("placement_rate")))


def value_faults(institutions: DataFrame, customers: DataFrame, loans: DataFrame):
    """Impossible placement rate and scores, salaried without income, negative principal."""
    inst_id, cust_id, loan_id = F.col("institution_id"), F.col("customer_id"), F.col("loan_id")
    bad_inst = inst_id == PLACEMENT_FAULT_INSTITUTION
    bad_score = cust_id.isin(*SCORE_FAULT_CUSTOMERS)
    no_income = cust_id.isin(*NO_INCOME_CUSTOMERS)
    negative = loan_id.isin(*NEGATIVE_AMOUNT_LOANS)
    inst2 = placement_fault(institutions)
    cust2 = customers.withColumns(
        {
            "cibil_score": F.when(bad_score, F.lit(999).cast("long")).otherwise(F.col("cibil_score")),
            "annual_income": F.when(no_income, F.lit(0.0)).otherwise(F.col("annual_income")),
            "employment_type": F.when(no_income, F.lit("Salaried")).otherwise(F.col("employment_type")),
        }
    )
    loans2 = loans.withColumn("loan_amount", F.when(negative, -F.col("loan_amount")).otherwise(F.col("loan_amount")))

    def change(df, cond, table, key, column, value):
        return df.where(cond).select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.lit(column).alias("column_name"),
            value.cast("string").alias("new_value"),
        )

    changes = _union(
        [
            change(inst2, bad_inst, "institutions", "institution_id", "placement_rate", F.col("placement_rate")),
            change(cust2, bad_score, "customers", "customer_id", "cibil_score", F.col("cibil_score")),
            change(cust2, no_income, "customers", "customer_id", "annual_income", F.col("annual_income")),
            change(cust2, no_income, "customers", "customer_id", "employment_type", F.col("employment_type")),
            change(loans2, negative, "loans", "loan_id", "loan_amount", F.col("loan_amount")),
        ]
    ).distinct()
    return inst2, cust2, loans2, changes


def _swap_choice(loans: DataFrame, seed: int) -> Column:
    """Whether a loan is among the floor(n * 82 / 500000) chosen ones outside the other faults.

    Loans are ordered by a hash of (loan_id, seed) and the first m are taken.
    The hash and id of the last one are found once and then compared with each
    row.  To avoid sorting the whole book, only a hashed sample expected to
    hold several times m loans is ranked; if it holds too few the sample grows.
    """
    ids = loans.select("loan_id").distinct()
    n = ids.count()
    m = n * SWAPS_PER_LOAN[0] // SWAPS_PER_LOAN[1]
    free = ~F.col("loan_id").isin(*MATURITY_FAULT_LOANS, *FUTURE_FAULT_LOANS)
    h = D.uniform("loan_id", seed, S_SWAP)
    share = min(1.0, (4 * m + 100) / max(n, 1))
    while m:
        ranked = global_rank(ids.where(free & (h < share)).withColumn("_h", h), [F.asc("_h"), F.asc("loan_id")], "_r")
        last = ranked.where(F.col("_r") <= m).agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("_h", "loan_id")).alias("last")).first()
        if last["n"] == m or (share >= 1.0 and last["n"]):
            cut, cut_id = last["last"]
            return free & ((h < cut) | ((h == cut) & (F.col("loan_id") <= cut_id)))
        if share >= 1.0:
            break
        share = min(1.0, share * 4)
    return F.lit(False)


def date_faults(loans: DataFrame, as_of: dt.date = AS_OF, seed: int = SEED):
    """Maturity before disbursement, future disbursement, swapped dates (in one step)."""
    swap = _swap_choice(loans, seed)
    lid = F.col("loan_id")
    early = lid.isin(*MATURITY_FAULT_LOANS)
    future = lid.isin(*FUTURE_FAULT_LOANS)
    faulted = loans.withColumns(
        {
            "maturity_date": F.when(early, F.date_sub("disbursement_date", 30)).otherwise(F.col("maturity_date")),
            "disbursement_date": F.when(future, F.date_add(F.lit(as_of), 180))
            .when(swap, F.col("application_date"))
            .otherwise(F.col("disbursement_date")),
            "application_date": F.when(swap, F.col("disbursement_date")).otherwise(F.col("application_date")),
        }
    )
    fault = (
        F.when(early, "maturity_before_disbursement").when(future, "future_disbursement").when(swap, "swapped_dates")
    )
    changes = (
        faulted.where(early | future | swap)
        .select("loan_id", fault.alias("fault"), "disbursement_date", "application_date", "maturity_date")
        .distinct()
    )
    return faulted, changes


def null_faults(customers: DataFrame, cut: dt.date = NULL_CUT, share: float = NULL_SHARE, seed: int = SEED) -> DataFrame:
    """Blank the employment type of about ``share`` of customers who joined before ``cut``."""
    lost = (F.col("customer_since") < F.lit(cut)) & (D.uniform("customer_id", seed, S_NULLS) < share)
    return customers.withColumn("employment_type", F.when(lost, F.lit(None).cast("string")).otherwise(F.col("employment_type")))
