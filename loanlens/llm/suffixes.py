"""Remove long repeated byte strings with suffix arrays.

The longest previous factor of a place is the longest string that starts there
and also starts earlier.  In suffix order it is shared with the nearest suffix
of smaller position before or after, so one pass each way finds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.repeats import Unit, covered, keyed, repeated_spans, with_spans

_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def suffix_array(symbols: np.ndarray, limit: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order of at least their first ``limit`` symbols, and their ranks by the first 1, 2, 4, ... symbols."""
    n = len(symbols)
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
    order = np.argsort(ranks[0])
    width = 1
    while width < limit and ranks[-1][order[-1]] < n - 1:
        ahead = np.zeros(n, np.int64)
        ahead[: n - width] = ranks[-1][width:] + 1
        key = ranks[-1] * (n + 1) + ahead
        order = np.argsort(key)
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        ranks.append(rank)
        width *= 2
    return order, ranks


def common_prefix(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at each a and b, up to the length the ranks cover."""
    n, length = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        x, y = a + length, b + length
        inside = np.maximum(x, y) < n
        same = inside & (ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)])
        length += same.astype(np.int64) << level
    return length


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest earlier place with a smaller value, or -1."""
    near = np.arange(len(values)) - 1
    open_ = np.arange(1, len(values))
    while len(open_):
        # What lies between a place and its candidate is larger, so the candidate's own candidate is next.
        open_ = open_[values[near[open_]] > values[open_]]
        near[open_] = near[near[open_]]
        open_ = open_[near[open_] >= 0]
    return near


def longest_previous_factor(order: np.ndarray, ranks: list[np.ndarray], later: bool = False) -> np.ndarray:
    """For each place of ``order`` the longest string there that also starts earlier (or ``later``); 0 elsewhere."""
    positions = -order if later else order
    n = len(order)
    before = nearest_smaller(positions)
    after = n - 1 - nearest_smaller(positions[::-1])[::-1]
    longest = np.zeros(len(ranks[0]), np.int64)
    for near in (before, after):
        there = (near >= 0) & (near < n)
        places = order[there]
        longest[places] = np.maximum(longest[places], common_prefix(ranks, places, order[near[there]]))
    return longest


def repeated_places(parts: list[np.ndarray], window: int, keep_first: bool = False) -> list[np.ndarray]:
    """Per part and passage of ``window`` symbols, whether it stands elsewhere in the parts (earlier, with ``keep_first``)."""
    # A symbol of its own after each part keeps matches within parts.
    ends = [np.array([256 + k]) for k in range(len(parts))]
    text = np.concatenate([x for pair in zip(parts, ends, strict=True) for x in pair])
    order, ranks = suffix_array(text, window)
    # Suffixes that share less than a passage with both neighbours have no match long enough.
    close = np.concatenate([[False], common_prefix(ranks, order[:-1], order[1:]) >= window, [False]])
    order = order[close[:-1] | close[1:]]
    longest = longest_previous_factor(order, ranks)
    if not keep_first:
        longest = np.maximum(longest, longest_previous_factor(order, ranks, later=True))
    sizes = np.array([len(p) + 1 for p in parts])
    begins = np.cumsum(sizes) - sizes
    return [longest[b : b + s - window] >= window for b, s in zip(begins, sizes, strict=True)]


def byte_unit(window: int) -> Unit:
    gram = max(1, min(64, window // 4))
    return Unit(
        window=window,
        gram=gram,
        hashes=lambda raw: _BYTES[np.frombuffer(raw, np.uint8)],
        prepare=lambda text: text.cast("binary"),
        part=lambda raw, at, length: F.substring(raw, at + 1, length),
        passages=lambda part, n, size: F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.substring(part, i, F.lit(size)))),
        symbols=lambda parts: [np.frombuffer(p, np.uint8).astype(np.int64) for p in parts],
    )


def drop_repeats(docs: DataFrame, window: int = 400, keep_first: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every document.

    Removes each byte covered by a string of ``window`` bytes that also starts
    earlier in the corpus, by document id and place, or with ``keep_first``
    off, anywhere else.  ``kept`` holds the remaining bytes; they may begin or
    end inside a character.  Matches stay within documents.  A NULL text is
    empty, and texts under ``window`` bytes stay whole.
    """
    rows = keyed(docs, doc_id, text)
    spans = repeated_spans(rows, byte_unit(window), partial(repeated_places, keep_first=keep_first), keep_first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, texts, starts, stops = (c.to_pylist() for c in batch.slice(at, 256).columns)
                out = []
                for t, a, b in zip(texts, starts, stops, strict=True):
                    raw = t.encode("utf-8", "replace")
                    if a:
                        inside, stretches = covered(np.array(a), np.array(b), len(raw))
                        kept = np.frombuffer(raw, np.uint8)[~inside].tobytes()
                        out.append((kept, len(raw), len(raw) - len(kept), stretches))
                    else:
                        out.append((raw, len(raw), 0, 0))
                kept, size, removed, stretches = zip(*out, strict=True)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "kept": kept, "n_bytes": size, "n_removed": removed, "n_spans": stretches})

    return with_spans(rows, spans).mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
