"""Take in delivered loans as a stream: each loan once, faulty ones set apart.

Two streams read the same deliveries, one for sound and one for faulty loans.
Each remembers the ids it has taken, so a copy is dropped however late it
arrives.  The sinks and the progress kept beside them make every loan land
exactly once, also after a stop: call the job again with the same ``home``.

The remembered ids grow with the book.  ``build_session`` keeps them in
RocksDB, on the executors' disks, spread over ``spark.sql.shuffle.partitions``
(fixed when a stream first starts).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import count_where, month_key, pct, sum_money_where
from loanlens.sources import catalog
from loanlens.sources.tables import SCHEMAS

AS_OF = dt.date(2024, 7, 15)
INTAKE_SCHEMA = "loan_intake"
CLEAN, QUARANTINE = "clean_loans", "quarantined_loans"


def broken_rules(as_of: dt.date) -> Column:
    """Names of all the rules that a loan breaks."""
    start = F.col("disbursement_date")
    rules = {
        "negative_amount": F.col("loan_amount") < 0,
        "matures_before_disbursement": F.col("maturity_date") < start,
        "disbursed_in_future": start > F.lit(as_of),
        "not_applied_before_disbursement": F.col("application_date") >= start,
    }
    return F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))


def deliveries(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The loans of a book folder as a stream of files."""
    # A file stream takes a single file only by a pattern.
    return spark.readStream.schema(SCHEMAS["loans"]).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder.rstrip('/')}/{{loans}}.parquet")


def take_in(arrivals: DataFrame, home: str, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Write all loans that have arrived to the clean and the quarantine table, and return both.

    ``home`` holds the rows and the progress; what an earlier call took in stays.
    """
    spark = arrivals.sparkSession
    judged = arrivals.withColumn("broken_rules", broken_rules(as_of))
    sound = F.size("broken_rules") == 0
    parts = {CLEAN: judged.where(sound).drop("broken_rules"), QUARANTINE: judged.where(~sound)}
    running = [
        rows.dropDuplicates(["loan_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{home}/{name}-progress")
        .trigger(availableNow=True)
        .start(f"{home}/{name}")
        for name, rows in parts.items()
    ]
    for stream in running:
        stream.awaitTermination()
    catalog.ensure_schema(spark, INTAKE_SCHEMA)
    return {name: catalog.point(spark, INTAKE_SCHEMA, name, f"{home}/{name}", columns=rows.schema) for name, rows in parts.items()}


def cohort_figures(clean: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Accepted and quarantined loans, accepted amount and default rate per month of disbursement."""
    columns = [month_key("disbursement_date").alias("cohort_month"), "loan_amount", "loan_status"]
    rows = clean.select(*columns, F.lit(True).alias("ok")).unionAll(quarantined.select(*columns, F.lit(False).alias("ok")))
    ok = F.col("ok")
    figures = rows.groupBy("cohort_month").agg(
        count_where(ok).alias("accepted_loans"),
        count_where(~ok).alias("quarantined_loans"),
        sum_money_where(ok).cast("double").alias("accepted_amount"),
        count_where(ok & (F.col("loan_status") == "Defaulted")).alias("defaulted_loans"),
    )
    return figures.withColumn("default_rate_pct", pct("defaulted_loans", "accepted_loans")).orderBy("cohort_month")


def loan_intake_stream(spark: SparkSession, folder: str, home: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Take in the folder's loans and return the figures of every cohort.

    Without ``home`` the intake starts anew in a folder of its own.
    """
    if home is None:
        catalog.ensure_schema(spark, INTAKE_SCHEMA)
        home = f"{catalog.location(spark, INTAKE_SCHEMA)}/intake-{uuid.uuid4().hex}"
    taken = take_in(deliveries(spark, folder), home, as_of)
    return cohort_figures(taken[CLEAN], taken[QUARANTINE])
