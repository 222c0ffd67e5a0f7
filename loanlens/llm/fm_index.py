"""Remove long repeated runs of words with an FM-index per shard.

The index keeps the Burrows-Wheeler transform of a shard in a wavelet tree of
packed bits.  Backward search extends all words of the streamed texts at once,
word by word to the left, for as long as the string read so far occurs again:
the matching statistics.  Strings that reach the threshold are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.repeats import Unit, covered, keyed, repeated_spans, with_spans
from loanlens.llm.suffixes import suffix_array

SPACE = r"[\x20\x09-\x0D]+"


class WaveletTree:
    """Counts a symbol in any prefix of a sequence, from one packed bit per symbol and level."""

    def __init__(self, values: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bits = (values >> level & 1).astype(bool)
            packed = np.packbits(np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)]), bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((level, packed, before, len(bits) - int(bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place in the last level's order that the first ``at`` values lead to for each symbol."""
        for level, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Backward search over a text of small integers."""

    def __init__(self, text: np.ndarray, longest: int):
        order, _ = suffix_array(text, longest)
        levels = max(1, int(text.max()).bit_length())
        self.tree = WaveletTree(text[order - 1], levels)
        counts = np.bincount(text)
        self.smaller = np.cumsum(counts) - counts
        self.zero = self.tree.rank(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix interval of symbol + string from the string's own."""
        shift = self.smaller[symbols] - self.zero[symbols]
        return shift + self.tree.rank(symbols, low), shift + self.tree.rank(symbols, high)


def matching_statistics(text: np.ndarray, ends: np.ndarray, index: FMIndex, most: int) -> np.ndarray:
    """Longest string ending at each of ``ends`` that occurs at least twice, up to ``most``."""
    length = np.zeros(len(ends), np.int64)
    alive, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), len(text))
    for step in range(most):
        low, high = index.extend(text[ends[alive] - step], low, high)
        again = high - low > 1
        alive, low, high = alive[again], low[again], high[again]
        length[alive] = step + 1
    return length


def repeated_places(parts: list[np.ndarray], window: int) -> list[np.ndarray]:
    """Per part and run of ``window`` words, whether it stands elsewhere in the parts."""
    names = np.unique(np.concatenate(parts))
    # Each part ends with a symbol of its own, smaller than any word.
    text = np.concatenate([x for k, p in enumerate(parts) for x in (np.searchsorted(names, p) + len(parts), [k])])
    sizes = np.array([len(p) for p in parts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    counts = np.maximum(sizes - window + 1, 0)
    ends = np.concatenate([np.arange(b + window - 1, b + window - 1 + c) for b, c in zip(begins, counts, strict=True)])
    found = matching_statistics(text, ends, FMIndex(text, len(text)), window) >= window
    return np.split(found, np.cumsum(counts)[:-1])


def _hash_words(raw: bytes) -> np.ndarray:
    words = raw.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def word_unit(window: int) -> Unit:
    return Unit(
        window=window,
        gram=max(1, min(5, window // 4)),
        hashes=_hash_words,
        prepare=lambda text: F.array_remove(F.split(text, SPACE), ""),
        part=lambda words, at, length: F.array_join(F.slice(words, at + 1, length), " ").cast("binary"),
        passages=lambda part, n, size: F.transform(
            F.array(F.split(part.cast("string"), " ")), lambda w: F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice(w, i, size)))
        )[0],
        symbols=lambda parts: [_hash_words(p) for p in parts],
    )


def drop_repeats(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, kept, n_words, n_removed) for every document.

    Removes each word covered by ``window`` words in a row that also stand
    anywhere else in the corpus, in the same document or another.  Words are
    runs without ASCII white space; ``kept`` joins the remaining ones by single
    spaces.  A NULL text has no words, and texts under ``window`` words stay whole.
    """
    rows = keyed(docs, doc_id, text)
    spans = repeated_spans(rows, word_unit(window), repeated_places)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, texts, starts, stops = (c.to_pylist() for c in batch.slice(at, 256).columns)
                out = []
                for t, a, b in zip(texts, starts, stops, strict=True):
                    words = t.encode("utf-8", "replace").split()
                    kept = words
                    if a:
                        inside, _ = covered(np.array(a), np.array(b), len(words))
                        kept = [words[i] for i in np.flatnonzero(~inside)]
                    out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
                kept, count, removed = zip(*out, strict=True)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "kept": kept, "n_words": count, "n_removed": removed})

    return with_spans(rows, spans).mapInArrow(cut, "doc_id long, kept string, n_words long, n_removed long")
