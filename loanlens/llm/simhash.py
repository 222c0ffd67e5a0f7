"""Near-duplicate texts by SimHash with bit-sliced comparison.

Equal fingerprints are merged first, so copies cost nothing.  Fingerprints
within the radius agree on some three of ``radius + 3`` bit groups and meet in
that group's bucket.  There the fingerprints are stored as vertical bit planes,
64 to a machine word, and carry-save counters update 64 distances at a time;
blocks in which every distance exceeds the radius are abandoned.  Buckets too
large for one task take an exact way without comparisons (``shared_neighbours``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.graph import connected_components
from loanlens.llm.storage import stored, whole_row

SEED = 42
BUCKET_LIMIT = 20_000
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a whole text, as a signed integer.

    A-Z are lower-cased and words are runs without ASCII white space.  A bit is
    set if it is set in over half of the hashes of all word shingles, repeats
    included.  Fewer words than a shingle count as one; no word gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    count = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    total = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        spans = zip(starts[at : min(count, at + (1 << 16))].tolist(), last[at : at + (1 << 16)].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a long."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [simhash(t, shingle) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(measure, "doc_id long, fingerprint long")


def within_radius(prints: np.ndarray, reach: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j < reach[i], whose fingerprints differ in at most ``radius`` bits.

    Pairs beyond ``reach`` may be among them; they are within the radius too.
    """
    blocks = -(-len(prints) // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # planes[b, k] holds bit b of the 64 fingerprints of block k.
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")

    first, last = np.arange(len(prints)) // 64, (reach - 1) // 64
    spans = last - first + 1
    found_i, found_j = [], []
    step = 1 << 15
    edges = np.concatenate([[0], np.cumsum(spans)])
    for at in range(0, int(edges[-1]), step):  # comparisons of one fingerprint with one block
        place = np.arange(at, min(at + step, int(edges[-1])))
        query = np.searchsorted(edges, place, side="right") - 1
        block = first[query] + place - edges[query]
        counters = [np.zeros(len(place), np.uint64) for _ in range((radius + 1).bit_length())]
        full = np.zeros(len(place), np.uint64)
        for b in range(64):
            wanted = -(prints[query] >> np.uint64(b) & np.uint64(1))
            carry = planes[b][block] ^ wanted
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            full |= carry
            if b % 8 == 7:
                beyond = full | _above(counters, radius)
                alive = beyond != _ALL
                if not alive.all():
                    query, block, full, beyond = query[alive], block[alive], full[alive], beyond[alive]
                    counters = [c[alive] for c in counters]
        close = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, column = np.nonzero(close)
        i, j = query[row], block[row] * 64 + column
        good = (j > i) & (j < len(prints))
        found_i.append(i[good])
        found_j.append(j[good])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_i]), np.concatenate([none, *found_j])


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits set where the sliced counters hold more than ``radius``."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], _ALL)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            above, equal = above | (equal & counters[k]), equal & ~counters[k]
    return above


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` after joining the trees of each a and b; every node points to its root."""
    while True:
        roots = parent[a], parent[b]
        apart = roots[0] != roots[1]
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(*roots)[apart], np.minimum(*roots)[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def bucket_links(radius: int):
    """Arrow function: sorted (bucket, fingerprint) rows to links that join each bucket's near fingerprints."""

    def link(buckets: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        ends = np.flatnonzero(np.append(buckets[1:] != buckets[:-1], True)) + 1
        reach = ends[np.searchsorted(ends, np.arange(len(prints)), side="right")]
        i, j = within_radius(prints.view(np.uint64), reach, radius)
        root = merge(np.arange(len(prints)), i, j)
        own = root != np.arange(len(prints))
        return pa.RecordBatch.from_pydict({"a": prints[own], "b": prints[root[own]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            buckets, prints = (np.concatenate([r, c.to_numpy(zero_copy_only=False)]) for r, c in zip(rest, batch.columns, strict=True))
            if not len(buckets):
                continue
            # The last bucket may go on in the next batch.
            changes = np.flatnonzero(buckets[1:] != buckets[:-1])
            cut = int(changes[-1]) + 1 if len(changes) else 0
            rest = buckets[cut:], prints[cut:]
            if cut:
                yield link(buckets[:cut], prints[:cut])
        if len(rest[0]):
            yield link(*rest)

    return run


def bucket_keys(radius: int) -> Column:
    """For each choice of three of ``radius + 3`` bit groups, a hash of the fingerprint's bits there."""
    groups = np.array_split(np.arange(64), radius + 3)
    keys = []
    for k, chosen in enumerate(combinations(groups, 3)):
        mask = sum(1 << int(b) for g in chosen for b in g)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))))
    return F.array(*keys)


def shared_neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """Links for fingerprints of crowded buckets, without comparing them.

    Two fingerprints differ in at most two bits exactly if both come within one
    bit of some value.  So each is linked to the smallest fingerprint at each
    value within one bit of it.  A radius of 4 or more repeats the step on the values.
    """
    near = prints.select("fingerprint", F.col("fingerprint").alias("value"))
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << b) - ((b == 63) << 64)).cast("long") for b in range(64)))
    for _ in range(radius // 2):
        near = near.select("fingerprint", F.explode(F.transform(flips, lambda f: F.col("value").bitwiseXOR(f))).alias("value")).distinct()
    least = near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return near.join(least, "value").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text",
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``radius`` bits apart; a document without such a link
    is its own component.  Texts without a word have fingerprint zero and link
    like others.  Repeated ids stay repeated rows.
    """
    if radius < 0 or radius % 2:
        raise ValueError("radius must be an even number")
    prints = stored(fingerprints(docs, shingle, doc_id, text))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    keyed = distinct.select(F.explode(bucket_keys(radius)).alias("bucket"), "fingerprint")
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    keyed = stored(keyed.join(sizes, "bucket"))
    usual = keyed.where(F.col("count") <= bucket_limit).select("bucket", "fingerprint")
    links = usual.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(bucket_links(radius), "a long, b long")
    crowded = keyed.where(F.col("count") > bucket_limit).select("fingerprint").distinct()
    components = connected_components(links.unionAll(shared_neighbours(crowded, radius)))
    members = distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    members = members.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = members.join(least, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one of smallest id.

    Rows are told apart by id and text, so a row without an id is kept if
    nothing resembles it, and of rows that repeat an id only one stays.
    Within a group a row with an id goes before one without.
    """
    named, said = F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`").cast("string")
    keyed = docs.select(whole_row(docs).alias("row"), F.xxhash64(named, said).alias("key"), named.alias("id"), said.alias("text"))
    groups = near_duplicates(keyed, shingle, radius, "key", "text").groupBy("doc_id", "component_id").agg(F.count("*").alias("copies"))
    ids = keyed.select("key", "id").distinct()
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key", "copies")
    chosen = groups.join(ids, groups.doc_id == ids["key"]).groupBy("component_id").agg(F.min(order).alias("first"))
    chosen = stored(chosen.select("first.key", "first.copies"))
    single = keyed.join(chosen.where("copies = 1"), "key", "left_semi").select("row.*")
    # Rows equal in id and text may differ elsewhere: the choice among them must not depend on their order.
    repeated = keyed.join(chosen.where("copies > 1"), "key", "left_semi").groupBy("key").agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return single.unionAll(repeated.select("row.*"))
