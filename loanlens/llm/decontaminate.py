"""Find benchmark items in training documents, also where words were changed.

CGK random walks turn edits into changed places: a walk reads a text word by
word and, depending on the word and the step, stays or moves on, so two texts
that differ by an edit soon read the same words again.  From each word of an item
and of a document several walks set out.  Each samples a few of the words it
reads as a key, and texts with a key in common are candidates.  Every candidate is
verified by its exact edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import whole_row
from loanlens.llm.winnowing import UNSPACED

#: Items of fewer words count only as they are: one changed word makes another short question of them.
MIN_EDITED = 8
ITEMS_AT_ONCE = 5_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Walks, the steps of each, how many of them make its key, and the different words that a key must hold. Together they
#: find over 99 % of the items of 8 words or more with a fifth of their words edited.
WALKS, STEPS, SAMPLED, LEAST_WORDS = 20, 8, 6, 4
#: White space in place of every ASCII character but letters and digits.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Latin-1 signs and the general punctuation block, in UTF-8.
_SIGNS = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81].")
_UNSPACED = re.compile(f"([{UNSPACED}])")
#: Punctuation that goes with the unspaced scripts.
_WIDE_SIGNS = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30FB\uFF01-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65]")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation, in UTF-8; each character of a script without spaces is a word."""
    text = (text or "").lower()
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", _WIDE_SIGNS.sub(" ", text))
    raw = text.encode("utf-8", "replace")
    if b"\xc2" in raw or b"\xe2" in raw:
        raw = _SIGNS.sub(b" ", raw)
    return raw.translate(_PLAIN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """A key of the ``size`` words from each place on that leaves room for them."""
    count = max(0, len(hashes) - size + 1)
    key = np.full(count, size, np.uint64)
    for k in range(size):
        key = (key ^ hashes[k : k + count]) * _STEP
        key ^= key >> np.uint64(29)
    return key


def edits_allowed(words: int, similarity: float) -> int:
    return int(words * (1 - similarity) + 1e-9) if words >= MIN_EDITED else 0


def walk_keys(hashes: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the walk from each word on: its key, the last word it reads, and how many different places the key holds."""
    draw = np.random.default_rng(walk)
    sampled = {0, *draw.choice(np.arange(1, STEPS), SAMPLED - 1, replace=False).tolist()}
    coins = draw.integers(0, 1 << 63, STEPS, np.uint64) * np.uint64(2) + np.uint64(1)
    read = np.append(hashes, np.zeros(STEPS, np.uint64))
    at = np.arange(len(hashes))
    key = np.full(len(hashes), walk + 1, np.uint64)
    places, moved = np.zeros(len(hashes), np.int8), np.ones(len(hashes), bool)
    for step in range(STEPS):
        word = read[at]
        if step in sampled:
            key = (key ^ word) * _STEP
            key ^= key >> np.uint64(29)
            places += moved
            moved[:] = False
        last = at
        # Each step of each walk has a coin of its own for every word.
        on = word * coins[step] >> np.uint64(63)
        at = at + on.view(np.int64)
        moved |= on.view(np.int64) > 0
    return key, last, places


@dataclass
class Index:
    """Sorted keys of the items' walks, with a bit table that rules most keys out at once."""

    items: list[tuple[int, list[bytes]]]
    #: For each walk, and for whole items by their length: (keys, item of each, words before the key in its item).
    walks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    whole: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    table: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, items: list[tuple[int, str]], similarity: float) -> Index:
        kept = [(i, w) for i, t in items if (w := words_of(t))]
        walks: dict[int, list] = {}
        whole: dict[int, list] = {}
        for n, (_, words) in enumerate(kept):
            hashes = word_hashes(words)
            if edits_allowed(len(words), similarity):
                for walk in range(WALKS):
                    key, last, places = walk_keys(hashes, walk)
                    for a in np.flatnonzero((last < len(words)) & (places >= LEAST_WORDS)).tolist():
                        walks.setdefault(walk, []).append((int(key[a]), n, a))
            else:
                whole.setdefault(len(words), []).append((int(run_keys(hashes, len(words))[0]), n, 0))
        size = sum(map(len, walks.values())) + sum(map(len, whole.values()))
        bits = max(22, (16 * size).bit_length())
        shift, table = np.uint64(64 - bits), np.zeros(1 << bits, bool)

        def packed(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, owner, before = zip(*sorted(rows), strict=True)
            table[(np.array(keys, np.uint64) >> shift).astype(np.int64)] = True
            return np.array(keys, np.uint64), np.array(owner), np.array(before)

        return cls(kept, {k: packed(v) for k, v in walks.items()}, {k: packed(v) for k, v in whole.items()}, table, shift)

    def candidates(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sorted rows (document, item, place at which the item would start) for documents that end at ``ends``."""
        found = [np.zeros((0, 3), np.int64)]
        for walk, known in self.walks.items():
            key, last, _ = walk_keys(hashes, walk)
            found.append(self._met(known, key, last, ends))
        for size, known in self.whole.items():
            key = run_keys(hashes, size)
            found.append(self._met(known, key, np.arange(len(key)) + size - 1, ends))
        return np.unique(np.concatenate(found), axis=0)

    def _met(self, known: tuple, keys: np.ndarray, last: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Candidates from keys that start at each word and reach to ``last``."""
        maybe = np.flatnonzero(self.table[(keys >> self.shift).astype(np.int64)])
        low, high = (np.searchsorted(known[0], keys[maybe], side=side) for side in ("left", "right"))
        count = high - low
        place = np.repeat(maybe, count)
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(place))
        # The document is the one that holds the key's words, wherever the item would start.
        doc = np.searchsorted(ends, place, side="right")
        inside = last[place] < ends[doc]
        return np.stack([doc, known[1][row], place - known[2][row]], axis=1)[inside]


def edit_distance_within(item: list[bytes], text: list[bytes]) -> int:
    """Least word edits that turn ``item`` into some run of words of ``text``."""
    ids = {w: k for k, w in enumerate(dict.fromkeys(item))}
    seen = np.array([ids.get(w, -1) for w in text])
    above = np.zeros(len(text) + 1, np.int64)
    places = np.arange(len(text) + 1)
    for n, word in enumerate(item, 1):
        row = np.minimum(above[1:] + 1, above[:-1] + (seen != ids[word]))
        row = np.concatenate([[n], row])
        above = np.minimum.accumulate(row - places) + places
    return int(above.min())


def find_leaks(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(doc_id, item_id, edits, item_words, similarity), one row per item found in a document, however short.

    An item is found where some run of the document's words is at most
    ``(1 - similarity) * item_words`` word edits away from it.  Case and
    punctuation don't count.  Items under eight words are found only where all
    their words stand unchanged.  NULL texts on either side match nothing.
    A large benchmark is searched for in blocks of bounded size, each against
    all documents.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text")).dropna()
    blocks = max(1, -(-rows.count() // ITEMS_AT_ONCE))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = "doc_id long, item_id long, edits long, item_words long, similarity double"
    found = None
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(Index.of(sorted((r.item_id, r.text) for r in own.distinct().collect()), similarity))
        hits = texts.mapInArrow(_search(index, similarity), schema)
        found = hits if found is None else found.unionAll(hits)
    return found


def _search(index, similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, 256):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                words = [words_of(t) for t in texts]
                sizes = np.array([len(w) for w in words])
                ends = np.cumsum(sizes)
                hashes = word_hashes([w for own in words for w in own])
                for d, item, place in index.value.candidates(hashes, ends).tolist():
                    rows.append((d + at, ids[d], item, place - int(ends[d] - sizes[d]), words[d]))
            yield _verified(rows, index.value.items, similarity)

    return search


def _verified(rows: list, items: list, similarity: float) -> pa.RecordBatch:
    best: dict[tuple[int, int, int], int] = {}
    for number, doc, item, place, words in rows:
        wanted = items[item][1]
        slack = edits_allowed(len(wanted), similarity)
        if best.get((number, doc, item), slack + 1) == 0:
            continue
        near = words[max(0, place - slack) : max(0, place + len(wanted) + slack)]
        # Each item word missing from the passage costs an edit: most chance hits end here.
        if sum((Counter(wanted) - Counter(near)).values()) > slack:
            continue
        edits = edit_distance_within(wanted, near)
        if edits <= slack:
            best[number, doc, item] = min(edits, best.get((number, doc, item), edits))
    found = [(doc, items[i][0], e, n := len(items[i][1]), 1 - e / n) for (_, doc, i), e in sorted(best.items())]
    columns = list(zip(*found, strict=True)) or [[]] * 5
    kinds = [pa.int64()] * 4 + [pa.float64()]
    names = ["doc_id", "item_id", "edits", "item_words", "similarity"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def drop_contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8, text: str = "text", least_words: int = 8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, whatever their ids.

    An item of fewer than ``least_words`` words, such as "Yes" or "The answer",
    is no evidence of a leak, since ordinary texts hold it too: it is left to
    :func:`find_leaks` to report.
    """
    said = F.col(f"`{text}`").cast("string")
    keyed = docs.select(whole_row(docs).alias("row"), F.xxhash64(said).alias("key"), said.alias("text"))
    leaks = find_leaks(keyed, items, similarity, "key", "text").where(F.col("item_words") >= least_words)
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")
