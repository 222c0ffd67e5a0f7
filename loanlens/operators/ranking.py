"""Rankings: top-k, top-n per group and a distributed global rank.

* :func:`top_k` orders, limits and numbers the kept rows.  Spark plans the
  order-plus-limit as a per-partition top-k merged at the end, so only
  ``k`` rows per partition move.
* :func:`top_n_per_group` filters ``row_number() <= n`` over a partitioned
  window.  Spark inserts a partial group limit before the shuffle, so a
  group holding a third of all rows still ships at most ``n`` rows per map
  partition.
* :func:`global_rank` numbers every row of a large input without putting
  all rows in one window partition: range-partitioned sort, per-partition
  counts and offsets, positions inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.session import ensure_checkpoint_dir

#: Rows of a number and a few keys that are broadcast at most; beyond, the rows are joined by a shuffle.
MOST_SHIFTS = 200_000


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``; optionally numbered 1..k in ``rank_col``.

    ``order`` must end with a unique key so ties are broken the same way on
    every run.
    """
    kept = df.orderBy(*order).limit(k)
    if rank_col is None:
        return kept
    # At most k rows: a single-partition window is fine here.
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked ``1..n`` within each group of ``by`` (unique, gapless ranks)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= n)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which NULL equals NULL, as it does in window partitions."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys))
    return left.join(renamed, same).drop(*(f"_right_{k}" for k in keys))


def _sorted_parts(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` range-sorted by ``by`` and ``order`` and checkpointed, with each row's ``_part`` and ``_pos``.

    Ranges are balanced by sampling, so a group holding a third of all rows
    spreads over many partitions, and every later step sees the same ones.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*[F.col(b) for b in by], *order)
    return placed.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Number every row 1..N by ``order`` (within ``by`` groups), distributed.

    ``order`` must make rows unique within a group.  After one range-partitioned
    sort, a row's number is its position in its partition plus the rows of its
    group in earlier ones: no second shuffle of the rows, and no task holds more
    than one sort partition.
    """
    tagged = _sorted_parts(df, by, order)
    keys = ["_part", *by]
    # About one row for each partition and group.
    sizes = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1
    shifts = sizes.select(*keys, shift.alias("_shift")).checkpoint(eager=True)
    if shifts.count() <= MOST_SHIFTS:
        # Sent to the sorted rows, which then stay where they are.
        shifts = F.broadcast(shifts)
    joined = join_null_safe(tagged, shifts, keys)
    return joined.withColumn(rank_col, F.col("_pos") + F.col("_shift")).drop("_part", "_pos", "_shift")


def running_sums(df: DataFrame, order: Sequence[Column], by: Sequence[str], weights: dict[str, str]) -> DataFrame:
    """Inclusive running sums of columns within groups of ``by`` in ``order``.

    ``weights`` maps each new column to the one it sums.  Works like
    :func:`global_rank`, with a window over the rows of one sort partition at a
    time in place of their positions.
    """
    tagged = _sorted_parts(df, by, order)
    keys = ["_part", *by]
    totals = tagged.groupBy(*keys).agg(*[F.sum(c).alias(f"_w_{name}") for name, c in weights.items()])
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_w_{name}").over(earlier), F.lit(0)).alias(f"_off_{name}") for name in weights])
    within = Window.partitionBy(*keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    joined = join_null_safe(tagged, offsets, keys)
    out = joined.withColumns({name: (F.col(f"_off_{name}") + F.sum(c).over(within)).cast("long") for name, c in weights.items()})
    return out.drop("_part", "_pos", *[f"_off_{name}" for name in weights])


def tie_ranks(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    descending: bool = True,
    rank_col: str = "rank",
    dense_col: str = "dense_rank",
) -> DataFrame:
    """SQL ``rank`` and ``dense_rank`` of ``value`` within ``by``, distributed.

    Rows are first reduced to distinct ``(by, value)`` pairs with their row
    counts (partial aggregation collapses a value shared by very many rows),
    the pairs get running counts, and the ranks are joined back on the pair.
    rank = rows with a strictly better value + 1; dense rank = distinct
    better values + 1.
    """
    v = F.col(value)
    pairs = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_ties"), F.lit(1).alias("_one"))
    ranked = running_sums(pairs, [v.desc() if descending else v.asc()], by, {"_through": "_ties", dense_col: "_one"}).withColumn(rank_col, F.col("_through") - F.col("_ties") + 1)
    return join_null_safe(df, ranked.select(*by, value, rank_col, dense_col), [*by, value])


def equal_count_bucket(rank: Column | str, total: Column | str | int, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based ``rank`` among ``total`` rows.

    Same split as SQL ``ntile``: the first ``total % buckets`` buckets hold
    one row more than the others.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else F.lit(total) if isinstance(total, int) else total
    size = F.floor(n / buckets).cast("long")
    extra = (n % buckets).cast("long")
    big_rows = extra * (size + 1)
    return F.when(r <= big_rows, F.floor((r - 1) / (size + 1)) + 1).otherwise(
        extra + F.floor((r - 1 - big_rows) / F.when(size > 0, size)) + 1
    ).cast("long")


def count_decreases(df: DataFrame, order: str, value: str) -> DataFrame:
    """One row: rows checked and rows whose ``value`` is below the previous row's.

    "Previous" follows ``order`` (unique).  The sorted rows are split over
    range partitions: steps inside a partition are compared by a window over
    that partition, steps across partition boundaries through a table of
    each partition's first and last value (one row per partition).
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = (
        df.select(order, value)
        .orderBy(order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    v = F.col(value)
    inside = Window.partitionBy("_part").orderBy("_pos")
    within = tagged.select((v < F.lag(v).over(inside)).alias("_b")).agg(F.count_if("_b").alias("_d"))
    ends = tagged.groupBy("_part").agg(F.min_by(v, F.col("_pos")).alias("_first"), F.max_by(v, F.col("_pos")).alias("_last"))
    # One row per sort partition.
    across = ends.select((F.col("_first") < F.lag("_last").over(Window.orderBy("_part"))).alias("_b")).agg(
        F.count_if("_b").alias("_d")
    )
    steps = within.unionByName(across).agg(F.sum("_d").cast("long").alias("decreases"))
    rows = tagged.agg(F.count(F.lit(1)).cast("long").alias("rows_checked"))
    return rows.select("rows_checked", steps.scalar().alias("decreases"))
