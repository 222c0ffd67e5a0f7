"""Deal rows out to tasks so that a larger table makes more tasks, not larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_A_TASK = 500_000


def dealt_by(table: DataFrame, *keys: str) -> DataFrame:
    """``table`` with the rows of a key together, about ``ROWS_A_TASK`` rows to a task at most.

    Grouping, windows and joins on ``keys`` then move no rows again.  The rows
    are counted first, so ``table`` should be read from files as it is.
    """
    rows = table.count()
    if rows <= ROWS_A_TASK:
        return table.repartition(*keys)
    usual = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.repartition(max(usual, -(-rows // ROWS_A_TASK)), *keys)
