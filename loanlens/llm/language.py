"""Identify the language of texts with a sparse multinomial logistic regression.

Features are the 1-, 2- and 3-grams of letters of a whole text, hashed into a
fixed number of buckets and weighted by TF-IDF.  Follow-the-regularised-leader
with elastic-net penalties trains the weights and keeps most of them at zero;
a temperature fitted on examples held back from training turns the scores into
calibrated probabilities.

Probabilities only compare the trained languages with each other.  Whether a
text is in any of them shows in its fit: how likely its n-grams are in the
language found, against texts known to be in that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BITS = 14
BUCKETS = 1 << BITS
GRAMS = (1, 2, 3)
#: Relative frequencies of n-grams are tiny; the factor brings a text's vector near unit length.
SCALE = 32.0
SLICE = 1 << 18
#: Share of an n-gram's likelihood that is the same for all n-grams, so that an unseen one is unlikely, not impossible.
UNSEEN = 0.01
#: Standard deviations by which the n-grams of a short text may be less usual by chance.
DEVIATIONS = 3.0
#: Buckets, their values, and the number of the language.
Example = tuple[np.ndarray, np.ndarray, int]
_MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


def _letters() -> np.ndarray:
    """Code points below 128 with everything but lower-case letters as spaces."""
    table = np.full(128, 32, np.uint32)
    table[97:123] = np.arange(97, 123)
    return table


_ASCII = _letters()


def _slices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, start, code points) of runs of texts, long texts in parts.

    Each part but a text's last repeats the two code points that follow it, so
    every n-gram starts in exactly one part.  Zeros close each part.
    """
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        low = text.lower()
        for at in range(0, max(len(low), 1), SLICE):
            part = low[at : at + SLICE]
            numbers.append(i)
            parts.append((part, low[at + SLICE : at + SLICE + 2]))
            size += len(part) + 4
            if size >= SLICE:
                yield _joined(numbers, parts)
                numbers, parts, size = [], [], 0
    if parts:
        yield _joined(numbers, parts)


def _joined(numbers: list[int], parts: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text = "".join(f"{part}{more}\0\0\0" for part, more in parts)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([(len(part), len(more) + 3) for part, more in parts])
    starts = np.cumsum(sizes.sum(axis=1)) - sizes.sum(axis=1)
    # What follows a part counts for its last n-grams but starts none of its own.
    own = np.repeat(np.tile([True, False], len(parts)), sizes.ravel())
    ascii_ = points < 128
    clean = np.where(ascii_, _ASCII[np.where(ascii_, points, 0)], points)
    return np.array(numbers), starts, np.where(own, clean, clean | np.uint32(1 << 31))


def _buckets(points: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size the bucket of the n-gram at each place; ``BUCKETS`` where none starts."""
    skip = points >> np.uint32(31) == 1
    plain = points & np.uint32(0x7FFFFFFF)
    for n in GRAMS:
        code = np.full(len(plain), n, np.uint32)
        for k in range(n):
            shifted = np.concatenate([plain[k:], np.full(k, 32, np.uint32)])
            code = (code ^ shifted) * _MIX[k]
            code ^= code >> np.uint32(15)
        bucket = (code >> np.uint32(32 - BITS)).astype(np.int64)
        bucket[skip] = BUCKETS
        yield bucket


def count_grams(texts: list[str]) -> Iterator[np.ndarray]:
    """Per text, how often each bucket occurs."""
    counts = None
    current = 0
    for numbers, starts, points in _slices(texts):
        ends = np.append(starts[1:], len(points))
        grams = list(_buckets(points))
        for i, a, b in zip(numbers, starts, ends, strict=True):
            if counts is not None and i != current:
                yield counts
                counts = None
            if counts is None:
                counts = np.zeros(BUCKETS, np.int64)
            current = i
            for bucket in grams:
                counts += np.bincount(bucket[a:b], minlength=BUCKETS + 1)[:BUCKETS]
    if counts is not None:
        yield counts


@dataclass
class Usage:
    """What n-grams are usual in each language.

    ``logs`` holds a row of log-likelihoods per language; ``usual`` is their mean
    over a typical text of the language, ``spread`` their deviation from it.
    """

    logs: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def fit(self, language: np.ndarray, mean: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """How far each text's mean log-likelihood lies above what is usual, chance allowed for."""
        chance = DEVIATIONS * self.spread[language] / np.sqrt(np.maximum(grams / len(GRAMS), 1))
        return mean - self.usual[language] + chance


@dataclass
class LanguageModel:
    """Trained weights: one row of ``weights`` per language, IDF and scale included."""

    languages: list[str]
    weights: np.ndarray
    temperature: float
    usage: Usage | None = None

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability and fit of each text; ``und``, 0 and 0 without any letter."""
        known = [t if t and any(map(str.isalpha, t)) else "" for t in texts]
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        rows = self.weights if self.usage is None else np.vstack([self.weights, self.usage.logs])
        sums, total = np.zeros((len(rows), len(texts))), np.zeros(len(texts))
        for numbers, starts, points in _slices(known):
            for bucket in _buckets(points):
                for c, weights in enumerate(rows):
                    np.add.at(sums[c], numbers, np.add.reduceat(weights[bucket], starts))
                np.add.at(total, numbers, np.add.reduceat((bucket < BUCKETS).astype(np.float64), starts))
        means, each = sums / np.maximum(total, 1), np.arange(len(texts))
        chance = softmax(means[: len(self.languages)].T / self.temperature)
        best = chance.argmax(axis=1)
        found = np.array([bool(t) for t in known], bool)
        names = [self.languages[b] if f else UNDETERMINED for b, f in zip(best, found, strict=True)]
        fit = np.zeros(len(texts))
        if self.usage is not None:
            fit = np.where(found, self.usage.fit(best, means[len(self.languages) + best, each], total), 0.0)
        return names, np.where(found, chance[each, best], 0.0), fit


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_weights(
    rows: list[Example], classes: int, alpha: float = 0.5, beta: float = 1.0,
    l1: float = 0.02, l2: float = 0.02, epochs: int = 4,
) -> np.ndarray:
    """FTRL-proximal over sparse (buckets, values, class) rows."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        active = np.sign(zs) * np.maximum(np.abs(zs) - l1, 0)
        return -active / ((beta + np.sqrt(ns)) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, y = rows[i]
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            error = softmax(x @ w)
            error[y] -= 1
            g = x[:, None] * error
            z[at] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * w
            n[at] = ns + g * g
    return weights(z, n)


def fit_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the least log loss on held-back examples."""
    if not len(truth):
        return 1.0
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def learn_usage(examples: list[Example], held: list[Example], classes: int) -> Usage:
    """Likelihoods from the relative n-gram frequencies of ``examples``; what is usual from texts held back."""
    share = np.zeros((classes, BUCKETS))
    for at, frequency, y in examples:
        share[y, at] += frequency
    share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-12)
    likely = (1 - UNSEEN) * share + UNSEEN / BUCKETS
    logs = np.log(likely)
    centre = (likely * logs).sum(axis=1)
    spread = np.sqrt((likely * (logs - centre[:, None]) ** 2).sum(axis=1))
    for c in range(classes):
        means = [frequency @ logs[c, at] for at, frequency, y in held if y == c]
        centre[c] = np.median(means) if means else centre[c]
    return Usage(np.hstack([logs, np.zeros((classes, 1))]), centre, spread)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Texts with each bucket, and texts, over the whole of column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for counts in count_grams([t or "" for t in batch.column(0).slice(at, 256).to_pylist()]):
                    seen[:BUCKETS] += counts > 0
                    seen[BUCKETS] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": at, "texts": seen[at]})

    rows = docs.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts"))
    seen = np.zeros(BUCKETS + 1, np.int64)
    for bucket, texts in rows.collect():  # one row per bucket at most
        seen[bucket] = texts
    return seen[:BUCKETS], int(seen[BUCKETS])


def train(docs: DataFrame, per_language: int = 400, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages of ``lang`` from the texts beside them.

    IDF weights come from all rows.  The regression itself is fitted on about
    ``per_language`` whole texts of each language, drawn by a hash of the text;
    a fifth of them is held back for the temperature.  Rows with a NULL text or
    language are left out; without any row left the model knows no language.
    """
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)), 1.0)
    languages = sorted(sizes)
    frequency, total = document_frequencies(rows)
    idf = np.log((1 + total) / (1 + frequency)) + 1

    share: Column = F.lit(None)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, per_language / sizes[name])).otherwise(share)
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                texts, langs = (c.to_pylist() for c in batch.slice(at, 64).columns)
                found = [(np.flatnonzero(c).astype("<i4"), c) for c in count_grams(texts)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": langs,
                        "at": pa.array([a.tobytes() for a, _ in found], pa.binary()),
                        "n": pa.array([c[a].astype("<i4").tobytes() for a, c in found], pa.binary()),
                    }
                )

    # At most about per_language rows of BUCKETS counts for each language.
    sample = rows.where(draw < share).mapInArrow(features, "lang string, at binary, n binary").collect()
    examples = []
    for r in sorted(sample, key=lambda r: (r["lang"], bytes(r["at"]), bytes(r["n"]))):
        at, n = np.frombuffer(r["at"], "<i4"), np.frombuffer(r["n"], "<i4")
        if len(at):
            examples.append((at, n / n.sum(), languages.index(r["lang"])))
    held, used = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    usage = learn_usage(used or held, held, len(languages))
    held, used = ([(at, f * idf[at] * SCALE, y) for at, f, y in part] for part in (held, used))
    weights = train_weights(used or held, len(languages))
    scores = np.array([x @ weights[at] for at, x, _ in held]).reshape(len(held), len(languages))
    temperature = fit_temperature(scores, np.array([y for _, _, y in held], int))
    folded = np.vstack([weights * idf[:, None] * SCALE, np.zeros((1, len(languages)))])
    return LanguageModel(languages, np.ascontiguousarray(folded.T), temperature, usage)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_fit`` for each whole text.

    ``lang_fit`` is about 0 or more for texts in the language found, and the
    further below 0 the less the text looks like that language (natural
    logarithms per n-gram).  A text that is NULL or has no letter gets ``und``,
    0 and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two numbers per language and bucket

    @F.pandas_udf("lang_pred string, lang_score double, lang_fit double")
    def predict(texts):
        import pandas as pd

        names, scores, fit = shared.value.predict([None if t is None else t for t in texts])
        return pd.DataFrame({"lang_pred": names, "lang_score": scores, "lang_fit": fit})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_fit")]
    found = docs.select(*kept, predict(F.col(text).cast("string")).alias("_found"))
    return found.select(*kept, "_found.lang_pred", "_found.lang_score", "_found.lang_fit")
