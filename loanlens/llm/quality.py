"""Score text quality with a sparse ensemble of rules.

Each text is reduced to a few statistics.  A small random forest over labelled
texts proposes rules: every path from a root to a node is a conjunction of
thresholds.  An L1-penalised logistic regression keeps the useful ones, and the
kept rules become one Spark column expression that scores any number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, eq

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

STATISTICS = (
    "words", "word_length", "distinct_words", "repeated_next", "symbols", "capitals", "digits", "lines",
    "distinct_lines", "line_words", "worst_line_symbols", "worst_line_capitals", "worst_line_repeats",
)
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
_CAPITALS, _DIGITS, _SPACE = bytes(range(65, 91)), b"0123456789", b" \t\n\r\x0b\x0c"
_PLAIN = _LETTERS + _DIGITS + _SPACE + b".,;:'\"-" + bytes(range(128, 256))
_LONG_LINE = 8


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one whole text; zeros for an empty one.

    Shares are of bytes or words.  ``worst_line_*`` is the highest share in any
    line of at least eight words, so that a spoiled passage shows in a long text.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    symbols = capitals = digits = repeated = 0
    worst = [0.0, 0.0, 0.0]
    lines = [line for line in raw.split(b"\n") if line.strip()]
    for line in lines:
        size = len(line)
        odd, upper = len(line.translate(None, _PLAIN)), size - len(line.translate(None, _CAPITALS))
        own = line.split()
        again = sum(map(eq, own, own[1:]))
        symbols, capitals, repeated = symbols + odd, capitals + upper, repeated + again
        digits += size - len(line.translate(None, _DIGITS))
        if len(own) >= _LONG_LINE:
            worst = [max(w, x) for w, x in zip(worst, (odd / size, upper / size, again / len(own)), strict=True)]
    n, size = len(words), len(raw)
    return (
        float(n), sum(map(len, words)) / n, len(set(words)) / n, repeated / n, symbols / size, capitals / size,
        digits / size, float(len(lines)), len(set(lines)) / len(lines), n / len(lines), *worst,
    )


def with_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and one double column for each of ``STATISTICS``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = [text_statistics(t) for t in part.column(1).to_pylist()]
                columns = [pa.array(c, pa.float64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)])
    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(measure, schema)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, above, threshold) conditions with its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(and_, (F.col(s) > t if above else F.col(s) <= t for s, above, t in self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over ``STATISTICS``, readable and usable as one column."""

    intercept: float
    rules: list[Rule] = field(default_factory=list)

    def score(self) -> Column:
        """Probability of label 1 as an expression over the columns of statistics."""
        terms = [F.when(r.column(), r.weight).otherwise(0.0) for r in self.rules]
        total = reduce(lambda a, b: a + b, terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def forest_rules(model) -> list[Rule]:
    """Every distinct path from a root to an inner node or leaf."""
    found: set[tuple] = set()

    def walk(node, path: tuple) -> None:
        if path:
            found.add(tuple(sorted(set(path))))
        if node.subtreeDepth():
            split = node.split()
            name, cut = STATISTICS[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*path, (name, False, cut)))
            walk(node.rightChild(), (*path, (name, True, cut)))

    for tree in model.trees:
        walk(tree._call_java("rootNode"), ())
    return [Rule(path) for path in sorted(found)]


def train_rules(
    labelled: DataFrame, max_rows: int = 20_000, trees: int = 8, depth: int = 3, penalty: float = 0.002
) -> RuleEnsemble:
    """Fit rules on rows of ``STATISTICS`` and ``label`` (0 or 1).

    At most about ``max_rows`` rows, drawn by a hash of their values, are used.
    Labels of one kind only give the share of that kind for every text, and no
    labels at all give 0.5.
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    sizes = {int(r["label"]): r["count"] for r in labelled.groupBy("label").count().collect()}
    total = sum(sizes.values())
    if len(sizes) < 2:
        certain = math.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))
        return RuleEnsemble(certain)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("labels")), F.lit(1 << 30)) / (1 << 30)
    # A bounded sample: few partitions keep the many small training steps cheap.
    sample = stored(labelled.where(draw < min(1.0, max_rows / total)).select(*STATISTICS, F.col("label").cast("double")).coalesce(4))
    inputs = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, minInstancesPerNode=5).fit(inputs)
    rules = forest_rules(forest)
    if not rules:
        return RuleEnsemble(math.log(sizes[1] / sizes[0]))
    flags = sample.select("label", *(r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    inputs = VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(inputs)
    kept = [Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w]
    return RuleEnsemble(float(lasso.intercept), kept)
