"""Find and collapse stretches of text that repeat themselves, like menus, logs or looping generated text.

A run is a stretch of words with period ``q`` (words ``q`` apart are equal) that
no neighbouring word extends.  Every run holds a Lyndon word of length ``q``
that is the longest one to start at its place, in the order of the words or in
its reverse.  So each place gives two candidates, and each candidate is extended
both ways by the longest common extension (LCE) of two places.  Suffix trees of
the words and of their reversal answer that: the extension is as long as the
path to the lowest common ancestor of two leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.suffixes import nearest_smaller

ROWS_AT_ONCE = 128
SYMBOLS_PER_TREE = 1 << 15
SPACE = " \t\n\v\f\r"
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuffixTree:
    """Ukkonen's suffix tree of ``text``, positive integers followed by one 0.

    Inner nodes count from 0, the root.  The leaf of suffix ``s`` is ``~s``.
    """

    def __init__(self, text: list[int]):
        self.step = step = max(text) + 1
        #: Node times ``step`` plus first symbol, to the child there.
        self.edges: dict[int, int] = {}
        #: Length of the string that leads to each inner node.
        self.depth = [0]
        edges, depth, link = self.edges, self.depth, [0]
        # A place in the text where the edge into each node, and into each leaf, can be read.
        begin, leaf = [0], []
        # The string still to be entered starts at ``node`` and goes on with ``ahead`` symbols from ``at``.
        node = at = ahead = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not ahead:
                    at = i
                key = node * step + text[at]
                child = edges.get(key)
                if child is not None:
                    if child < 0:
                        first = leaf[~child]
                    else:
                        first = begin[child]
                        long = depth[child] - depth[node]
                        if ahead >= long:
                            node, at, ahead = child, at + long, ahead - long
                            continue
                    other = text[first + ahead]
                    if other == symbol:
                        ahead += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    fork = len(begin)
                    begin.append(first)
                    depth.append(waiting - 1)
                    link.append(0)
                    edges[key] = fork
                    if child < 0:
                        leaf[~child] = first + ahead
                    else:
                        begin[child] = first + ahead
                    edges[fork * step + other] = child
                    key = fork * step + symbol
                    if unlinked:
                        link[unlinked] = fork
                    unlinked = fork
                elif unlinked:
                    link[unlinked] = node
                    unlinked = 0
                edges[key] = ~len(leaf)
                leaf.append(i)
                waiting -= 1
                if node:
                    node = link[node]
                elif ahead:
                    ahead -= 1
                    at = i - waiting + 1

    def tour(self) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and the depth of the node where the tour turns from one to the next."""
        keys = np.fromiter(self.edges.keys(), np.int64, len(self.edges))
        order = np.argsort(keys)[::-1]
        children = np.fromiter(self.edges.values(), np.int64, len(keys))[order].tolist()
        # A node's children, last one first, since the tour takes them from the end.
        first = len(keys) - np.searchsorted(keys[order][::-1], np.arange(len(self.depth) + 1) * self.step)
        ends, depth = first.tolist(), self.depth
        suffixes, turns = [], []
        open_, lows = [0], [0]
        while open_:
            node, low = open_.pop(), lows.pop()
            if node < 0:
                suffixes.append(~node)
                turns.append(low)
            else:
                own = children[ends[node + 1] : ends[node]]
                open_ += own
                lows += [depth[node]] * len(own)
                lows[-1] = low
        return np.array(suffixes), np.array(turns, np.int32)


class CommonExtension:
    """Length of the common prefix of any two suffixes, in constant time each."""

    def __init__(self, symbols: np.ndarray):
        order, turns = SuffixTree([*symbols.tolist(), 0]).tour()
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        # The shallowest turn among every 1, 2, 4, ... neighbours.
        self.lowest = [turns]
        while (width := 1 << len(self.lowest)) <= len(turns):
            last = self.lowest[-1]
            self.lowest.append(np.minimum(last[: len(turns) - width + 1], last[width // 2 : len(turns) - width // 2 + 1]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places a != b."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y)
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            out[own] = np.minimum(self.lowest[k][low[own]], self.lowest[k][high[own] - (1 << k) + 1])
        return out


def all_runs(symbols: np.ndarray, repeats: int = 2, least: int = 2) -> np.ndarray:
    """Sorted rows (start, period, length) of the runs of at least ``repeats`` periods and ``least`` symbols.

    ``symbols`` are positive integers; ``repeats`` is 2 or more.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    ahead, behind = CommonExtension(symbols), CommonExtension(symbols[::-1])
    found = []
    # The next smaller suffix ends the longest Lyndon word at a place; in reverse order it is the next larger one.
    for rank in (ahead.rank, -ahead.rank):
        end = n - nearest_smaller(rank[::-1])[::-1][:n]
        place = np.flatnonzero(end < n)
        period = end[place] - place
        stop = end[place] + ahead(place, end[place])
        start = place - behind(n - place, n - end[place])
        found.append(np.stack([start, period, stop - start], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[runs[:, 2] >= np.maximum(least, repeats * runs[:, 1])]


def suspicious(gaps: np.ndarray, repeats: int) -> np.ndarray:
    """Rows (start, stop) of separate stretches that together hold every run of ``repeats`` periods.

    ``gaps`` says how far back each word last stood.  Past its first period, a
    run of period ``q`` has only gaps up to ``q``.  So with ``q`` between
    ``w / 2`` and ``w``, it shows as ``(repeats - 1) * q`` gaps in a row up to ``w``.
    """
    found = [np.zeros((0, 2), np.int64)]
    width = 1
    while (short := (repeats - 1) * (width // 2 + 1)) <= len(gaps):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gaps <= width, [False]]))).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= short]
        # Its first period lies before them.
        most = np.minimum((edges[:, 1] - edges[:, 0]) // (repeats - 1), width)
        found.append(np.stack([np.maximum(edges[:, 0] - most, 0), edges[:, 1]], axis=1))
        width *= 2
    return np.concatenate(found)


def merged(spans: np.ndarray) -> np.ndarray:
    """Sorted ``spans`` (start, stop) with those that overlap as one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    fresh = np.flatnonzero(np.append(True, spans[1:, 0] >= reach[:-1])[: len(spans)])
    return np.stack([spans[fresh, 0], reach[np.append(fresh[1:], len(spans))[: len(fresh)] - 1]], axis=1)


def last_seen(ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each word how far back it last stood in its text; beyond any width for its first time."""
    order = np.argsort(ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids, kind="stable")
    gaps = np.full(len(ids), 1 << 62)
    back = np.diff(order)
    gaps[order[1:]] = np.where((np.diff(ids[order]) == 0) & (order[:-1] >= begins[order[1:]]), back, 1 << 62)
    return gaps


def text_runs(ids: np.ndarray, sizes: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """Sorted rows (start, period, length) of the runs in texts laid end to end; ``ids`` number their words."""
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    spans = suspicious(last_seen(ids, begins), repeats)
    # What lies before a text's first word is another text.
    spans[:, 0] = np.maximum(spans[:, 0], begins[spans[:, 1] - 1])
    spans = merged(spans)
    lengths = spans[:, 1] - spans[:, 0]
    found = [np.zeros((0, 3), np.int64)]
    # Several stretches share a tree; a symbol of its own after each keeps them apart.
    group = np.cumsum(lengths) // SYMBOLS_PER_TREE
    for own in np.split(spans, np.flatnonzero(np.diff(group)) + 1) if len(spans) else []:
        places = np.concatenate([np.append(np.arange(a, b), -1) for a, b in own.tolist()])
        ends = np.flatnonzero(places < 0)
        symbols = np.unique(ids[places], return_inverse=True)[1] + 1
        symbols[ends] = len(symbols) + 1 + np.arange(len(ends))
        runs = all_runs(symbols, repeats, least)
        runs[:, 0] = places[runs[:, 0]]
        found.append(runs)
    return np.concatenate(found)


def _collapse(texts: pa.Array, repeats: int, least: int) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each of ``texts``."""
    words = pc.ascii_split_whitespace(pc.utf8_trim(texts.fill_null(""), characters=SPACE))
    # A text without words is split into one empty word.
    flat = words.flatten()
    sizes = np.where(pc.equal(pc.binary_length(pc.list_element(words, 0)), 0), 0, pc.list_value_length(words))
    flat = flat.filter(pc.greater(pc.binary_length(flat), 0))
    ends = np.cumsum(sizes)
    runs = text_runs(flat.dictionary_encode().indices.to_numpy(), sizes, repeats, least)
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 1], 1)
    np.add.at(change, runs[:, 0] + runs[:, 2], -1)
    keep = np.cumsum(change[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
    kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(keep)))
    start = runs[:, 0] - (ends - sizes)[owner]
    listed = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, runs[:, 2], runs[:, 1])], names=["start", "length", "period"])
    bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))
    return [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed), pc.binary_join(kept, " ")]


def collapse_repetition(docs: DataFrame, repeats: int = 4, least: int = 6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed), one row for each row of ``docs``.

    ``runs`` lists, by start and then period, every run of at least ``repeats``
    periods and ``least`` words: ``start`` (words before it), ``length`` and its
    smallest ``period``.  ``collapsed`` joins by single spaces the words that no
    run holds after its first period.  Words are stretches without ASCII white
    space.  A NULL or empty text has no words and no run.  Equal rows give equal
    results, and ids may be NULL or of any type.
    """
    if repeats < 2:
        raise ValueError("a run has at least two periods")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(0), *_collapse(part.column(1), repeats, least)], names=["doc_id", "n_words", "runs", "collapsed"])

    schema = T.StructType([rows.schema["doc_id"], *T._parse_datatype_string(f"n_words bigint, runs {RUNS}, collapsed string").fields])
    return rows.mapInArrow(search, schema)
