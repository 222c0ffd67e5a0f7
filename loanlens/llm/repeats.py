"""Find every passage of a given length that stands more than once in a corpus.

A passage is ``window`` symbols (bytes or words) of one document.  Its anchor
is the smallest hash among its short grams, so equal passages have equal
anchors wherever they stand.  Neighbouring passages with the same anchor form a
run, and runs, not passages, travel over the network:

1. an anchor that occurs once settles its run: nothing there is repeated;
2. runs that are equal as a whole are repeated as a whole, which settles
   copies of documents however many there are;
3. only different runs with the same anchor, at the borders of copied parts,
   need their text.  They meet in shards, where an index given by the caller
   finds the repeated passages exactly.

Anchors with more different runs than one shard should hold are settled by
counting their passages one by one, in Spark, so no shard grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

SLICE = 1 << 17
SHARD_SYMBOLS = 1 << 18
RUNS_PER_SHARD = 2000
NO_ID = -(1 << 63)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count, base & ((1 << 64) - 1), np.uint64)]))


@dataclass(frozen=True)
class Unit:
    """What a text is made of, and how Spark and Python cut it.

    ``hashes`` gives a 64-bit number for each symbol of a text, ``part`` the
    binary column of ``length`` symbols from place ``at``, and ``symbols`` turns
    such a part into integers for an index.
    """

    window: int
    gram: int
    hashes: Callable[[bytes], np.ndarray]
    prepare: Callable[[Column], Column]
    part: Callable[[Column, Column, Column], Column]
    passages: Callable[[Column, Column, int], Column]
    symbols: Callable[[list[bytes]], list[np.ndarray]]


class Runs:
    """Cuts streams of symbols into runs of passages with the same anchor."""

    def __init__(self, window: int, gram: int):
        self.window, self.gram = window, gram
        size = SLICE + window + 1
        self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)

    def of(self, hashes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(first passage, passages, anchor, hash of the whole run) over texts laid end to end."""
        inside = np.zeros(len(hashes), bool)
        ends = np.cumsum(sizes)
        for end, size in zip(ends.tolist(), sizes.tolist(), strict=True):
            if size >= self.window:
                inside[end - size : end - self.window + 1] = True
        for at in range(0, len(hashes), SLICE):
            starts = np.flatnonzero(inside[at : at + SLICE])
            if len(starts):
                yield self._slice(hashes[at : at + SLICE + self.window - 1], starts, at)

    def _slice(self, values: np.ndarray, starts: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        n, width = len(values), self.window - self.gram + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.up[:n], out=total[1:])
        grams = (total[self.gram :] - total[: n + 1 - self.gram]) * self.down[: n + 1 - self.gram]
        grams = (grams ^ grams >> np.uint64(32)) * _MIX
        # The low bits hold the place, counted from the end: of equal grams the last is smallest.
        low = np.uint64((1 << 20) - 1)
        keys = (grams | low) - np.arange(len(grams), dtype=np.uint64)
        # Smallest key of every ``width`` neighbours, from running minima of blocks in both directions.
        blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        blocks[: len(keys)] = keys
        blocks = blocks.reshape(-1, width)
        right = np.minimum.accumulate(blocks, axis=1).ravel()
        left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(left[starts], right[starts + width - 1])
        change = np.flatnonzero(least[1:] != least[:-1]) + 1
        first = starts[np.concatenate([[0], change])]
        last = starts[np.concatenate([change - 1, [len(starts) - 1]])]
        anchor = grams[(low - (least[np.concatenate([[0], change])] & low)).astype(np.int64)]
        whole = (total[last + self.window] - total[first]) * self.down[first]
        return first + at, last - first + 1, anchor, whole


def text_runs(docs: DataFrame, unit: Unit) -> DataFrame:
    """Runs of every text of ``docs`` (doc_id, version, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs(unit.window, unit.gram)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                hashes = [unit.hashes(t.encode("utf-8", "replace")) for t in part.column(2).to_pylist()]
                sizes = np.array([len(h) for h in hashes])
                begins = np.cumsum(sizes) - sizes
                for first, count, anchor, whole in runs.of(np.concatenate(hashes), sizes):
                    doc = np.searchsorted(begins + sizes, first, side="right")
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": part.column(0).take(pa.array(doc)),
                            "version": part.column(1).take(pa.array(doc)),
                            "at": (first - begins[doc]).astype(np.int32),
                            "n": count.astype(np.int32),
                            "anchor": anchor.view(np.int64),
                            "whole": whole.view(np.int64),
                        }
                    )

    return docs.select("doc_id", "version", "text").mapInArrow(cut, "doc_id long, version long, at int, n int, anchor long, whole long")


def shard_search(unit: Unit, repeated: Callable[[list[np.ndarray], int], list[np.ndarray]]):
    """Arrow function: parts of runs sorted by anchor to the passages ``repeated`` finds in them."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        found = repeated(unit.symbols([r[4] for r in rows]), unit.window)
        out = [[], [], [], []]
        for (doc, version, at, _, _), places in zip(rows, found, strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], places, [False]])))
            for a, b in edges.reshape(-1, 2).tolist():
                for column, value in zip(out, (doc, version, at + a, at + b - 1 + unit.window), strict=True):
                    column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names=["doc_id", "version", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, current = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[3] != current and size >= SHARD_SYMBOLS:
                    yield search(rows)
                    rows, size = [], 0
                current = row[3]
                rows.append(row)
                size += len(row[4])
        if rows:
            yield search(rows)

    return run


def repeated_spans(
    docs: DataFrame, unit: Unit, repeated: Callable[[list[np.ndarray], int], list[np.ndarray]], keep_first: bool = False,
    runs_per_shard: int = RUNS_PER_SHARD,
) -> DataFrame:
    """(doc_id, version, start, stop): spans of ``docs`` that repeated passages cover; they may overlap.

    With ``keep_first`` the first of equal passages, by id and place, is not covered.
    """
    runs = stored(text_runs(docs, unit))
    first = [F.min(F.struct("doc_id", "version", "at")).alias("first")] if keep_first else []
    later = F.struct("doc_id", "version", "at") != F.col("first") if keep_first else F.lit(True)
    stop = (F.col("at") + F.col("n") + (unit.window - 1)).alias("stop")
    span = ["doc_id", "version", F.col("at").alias("start"), stop]

    anchors = runs.groupBy("anchor").agg(F.count("*").alias("runs"), F.min("whole").alias("a"), F.max("whole").alias("b"), *first)
    # Stored, so that Spark can split the runs of a frequent anchor in the join.
    anchors = stored(anchors.where("runs > 1").select("anchor", (F.col("a") == F.col("b")).alias("equal"), *(["first"] if keep_first else [])))
    shared = stored(runs.join(anchors, "anchor"))
    equal = shared.where(F.col("equal") & later).select(*span)

    mixed = shared.where(~F.col("equal")).drop("first")
    kinds = stored(mixed.groupBy("anchor", "whole").agg(F.count("*").alias("runs"), F.min(F.struct("doc_id", "version", "at", "n")).alias("one"), *first))
    copies = mixed.join(kinds.where("runs > 1").drop("one", "runs"), ["anchor", "whole"]).where(later).select(*span)

    # One of each kind of run goes on with its text.
    sizes = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    wanted = kinds.join(sizes, "anchor").select("one.*", "anchor", "kinds")
    wanted = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "n", "anchor", "kinds")).alias("runs"))
    texts = docs.join(wanted, ["doc_id", "version"]).select("doc_id", "version", unit.prepare(F.col("text")).alias("text"), "runs")
    parts = F.transform("runs", lambda r: F.struct(r["at"].alias("at"), r["anchor"].alias("anchor"), r["kinds"].alias("kinds"), r["n"].alias("n"),
                                                   unit.part(F.col("text"), r["at"], r["n"] + (unit.window - 1)).alias("part")))
    parts = stored(texts.select("doc_id", "version", F.explode(parts).alias("r")).select("doc_id", "version", "r.*").dropDuplicates(["doc_id", "version", "at"]))
    columns = ["doc_id", "version", "at", "anchor", "part"]
    shards = parts.where(F.col("kinds") <= runs_per_shard).select(*columns).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "version", "at")
    borders = shards.mapInArrow(shard_search(unit, repeated), "doc_id long, version long, start int, stop int")

    passages = F.posexplode(unit.passages(F.col("part"), F.col("n"), unit.window)).alias("k", "passage")
    single = parts.where(F.col("kinds") > runs_per_shard).select("doc_id", "version", "at", "anchor", "n", "part").select("doc_id", "version", "at", "anchor", passages)
    single = single.select("doc_id", "version", (F.col("at") + F.col("k")).alias("at"), "anchor", "passage")
    again = single.groupBy("anchor", "passage").agg(F.count("*").alias("passages"), *first).where("passages > 1").drop("passages")
    crowded = single.join(again, ["anchor", "passage"]).where(later).select("doc_id", "version", F.col("at").alias("start"), (F.col("at") + unit.window).alias("stop"))
    return equal.unionAll(copies).unionAll(borders).unionAll(crowded)


def keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, version, text): NULL texts are empty; ``version`` tells rows of one id with different texts apart."""
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.select("doc_id", F.xxhash64("text").alias("version"), "text")


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Each row with the spans of its text as arrays ``starts`` and ``stops``, and its id as it came."""
    own = spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    joined = rows.join(own, ["doc_id", "version"], "left")
    return joined.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))


def covered(starts: np.ndarray, stops: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Which of ``size`` places sorted spans cover, and in how many stretches."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, stops, -1)
    inside = np.cumsum(change[:size]) > 0
    return inside, int(np.count_nonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)) == 1))
