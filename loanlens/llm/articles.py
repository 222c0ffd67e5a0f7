"""Extract the main text of web pages with a graphical model over their elements.

Each block element of a page is a node that either belongs to the main text (or
leads to it) or doesn't.  What is known of the element speaks for one or the
other, and potentials between parent and child make neighbours agree: hardly
anything inside a menu is main text.  Sum-product message passing, from the
leaves up and back down, gives each node's exact probability.  All weights are
learned by maximum likelihood from pages with marked main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.layouts import labelled_pages

PAGES_AT_ONCE = 64
MARK = "data-main"
#: A comment, a tag with its attributes, or a declaration. Unclosed ones run to the end, so no text is read twice.
TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no markup, and is never text of the page.
RAW = {t: re.compile(rf"</{t}\b", re.IGNORECASE) for t in "script style title textarea noscript iframe noframes xmp".split()}
#: Elements that begin a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hgroup html li main menu nav object ol p pre section select summary svg table tbody td template tfoot th thead tr ul".split()
)
#: Blocks that hold no text for readers.
SILENT = frozenset("button object select svg template".split())
#: Blocks that end an open one of the kinds named, within the nearest of the last.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"tbody"}, {"table"}),
}
MAIN = frozenset(["article", "main"])


class Page:
    """The block elements of a page, each after its parent, and the text between their borders."""

    def __init__(self, html: str):
        self.tags, self.parents, self.depths, self.names, self.marks = ["#page"], [-1], [0], [""], [None]
        #: (block, text, characters of it in links) in page order.
        self.texts: list[tuple[int, str, int]] = []
        self.open, self.count = [0], defaultdict(int)
        self.parts, self.linked, self.link = [], 0, -1
        at = 0
        while found := TOKEN.search(html, at):
            self._text(html[at : found.start()])
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                self._end(tag)
            elif tag in RAW:
                end = RAW[tag].search(html, at)
                at = end.start() if end else len(html)
            else:
                self._start(tag, found[3])
        self._text(html[at:])
        self._border()

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self.parts.append(text)
            if self.link >= 0:
                self.linked += len(text)

    def _border(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.texts.append((self.open[-1], text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link = self.open[-1]
        elif tag == "br" or tag == "hr" or tag == "img":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self._border()
            if self.count["p"]:
                self._close({"p"}, {"table", "td", "th", "button", "object"})
            if tag in ENDS:
                self._close(*ENDS[tag])
            self.tags.append(tag)
            self.parents.append(self.open[-1])
            self.depths.append(len(self.open))
            self.names.append(" ".join(NAMES.findall(attributes)) if "=" in attributes else "")
            self.marks.append("no" if f'{MARK}="no"' in attributes else None)
            self.open.append(len(self.tags) - 1)
            self.count[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.link = -1
        elif self.count[tag]:
            self._border()
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        node = self.open.pop()
        self.count[self.tags[node]] -= 1
        if node == self.link:
            self.link = -1
        return self.tags[node]

    def _close(self, kinds: set[str], within: set[str]) -> None:
        """End the innermost open block of ``kinds``, unless one of ``within`` lies between."""
        if any(self.count[k] for k in kinds):
            for node in reversed(self.open):
                if self.tags[node] in kinds:
                    while self.open[-1] >= node:
                        self._pop()
                    return
                if self.tags[node] in within:
                    return

    def traits(self) -> list[list[str]]:
        """What is known of each node."""
        n = len(self.tags)
        size, linked, main = [0] * n, [0] * n, [t in MAIN for t in self.tags]
        for node, text, links in self.texts:
            size[node] += len(text)
            linked[node] += links
        own = size[:]
        leads = main[:]
        for node in range(n - 1, 0, -1):
            above = self.parents[node]
            size[above] += size[node]
            linked[above] += linked[node]
            leads[above] |= leads[node]
        out = []
        for node, tag in enumerate(self.tags):
            main[node] |= node > 0 and main[self.parents[node]]
            links = f"links {4 * linked[node] // max(1, size[node])}"
            known = ["any", tag, links, f"{tag} {links}", f"size {size[node].bit_length() // 2}", f"share {4 * size[node] // max(1, size[0])}"]
            known.append(f"own {own[node].bit_length() // 2}")
            if leads[0]:
                known.append("in main" if main[node] else "to main" if leads[node] else "beside main")
            if self.names[node]:
                known += {f"name {w.lower()}" for w in NAME.findall(self.names[node])}
            out.append(known)
        return out


class Forest:
    """The trees of many pages as arrays."""

    def __init__(self, pages: list[Page], numbers: dict[str, int], learn: bool = False):
        sizes = np.array([len(p.tags) for p in pages])
        self.first = np.cumsum(sizes) - sizes
        self.parent = np.concatenate([np.array(p.parents) + f for p, f in zip(pages, self.first.tolist(), strict=True)])
        depth = np.concatenate([p.depths for p in pages])
        order = np.argsort(depth, kind="stable")
        #: The nodes of each level below the roots.
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]
        nodes, traits, node = [], [], 0
        for page in pages:
            for known in page.traits():
                for trait in known:
                    number = numbers.setdefault(trait, len(numbers)) if learn else numbers.get(trait)
                    if number is not None:
                        nodes.append(node)
                        traits.append(number)
                node += 1
        self.nodes, self.traits = np.array(nodes, np.int64), np.array(traits, np.int64)

    def log_odds(self, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds that each node is main text, and the joint probabilities of each node's parent and its own state.

        ``pairs[p, c]`` is the potential of a parent in state p above a child in state c.
        """
        up = np.bincount(self.nodes, weights[self.traits], len(self.parent))
        sent = np.zeros(len(up))
        for level in reversed(self.levels):
            own = up[level]
            sent[level] = np.logaddexp(pairs[1, 0], pairs[1, 1] + own) - np.logaddexp(pairs[0, 0], pairs[0, 1] + own)
            np.add.at(up, self.parent[level], sent[level])
        whole, joint = up.copy(), np.zeros((len(up), 2, 2))
        for level in self.levels:
            above = whole[self.parent[level]] - sent[level]
            whole[level] += np.logaddexp(pairs[0, 1], pairs[1, 1] + above) - np.logaddexp(pairs[0, 0], pairs[1, 0] + above)
            scores = pairs + np.array([0, 1])[:, None] * above[:, None, None] + np.array([0, 1]) * up[level][:, None, None]
            scores = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
            joint[level] = scores / scores.sum(axis=(1, 2), keepdims=True)
        return whole, joint


@dataclass
class ArticleModel:
    """Weights of what is known of a node, and the potentials between parents and children."""

    numbers: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray

    def texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page, its blocks on lines of their own."""
        parsed = [Page(p or "") for p in pages]
        forest = Forest(parsed, self.numbers)
        main = forest.log_odds(self.weights, self.pairs)[0] > 0
        return ["\n".join(t for node, t, _ in p.texts if main[f + node] and p.tags[node] not in SILENT) for p, f in zip(parsed, forest.first.tolist(), strict=True)]


def marked(page: Page) -> list[bool]:
    """For each node, whether neither it nor anything around it is marked as no main text."""
    out = []
    for above, mark in zip(page.parents, page.marks, strict=True):
        out.append(mark is None and (above < 0 or out[above]))
    return out


def train(pages: list[str] | None = None, rounds: int = 150, rate: float = 0.3, penalty: float = 0.3) -> ArticleModel:
    """Learn from ``pages``, by default invented ones, in which ``data-main="no"`` marks what is no main text.

    Raises the likelihood of the marks, less a penalty on squared weights.  The
    gradient compares what is marked with what message passing expects.
    """
    parsed = [Page(p) for p in (labelled_pages() if pages is None else pages)]
    numbers: dict[str, int] = {}
    forest = Forest(parsed, numbers, learn=True)
    truth = np.concatenate([marked(p) for p in parsed]).astype(np.int64)
    below = np.flatnonzero(forest.parent >= 0)
    told = np.zeros((2, 2))
    np.add.at(told, (truth[forest.parent[below]], truth[below]), 1)
    values, size = np.zeros(len(numbers) + 4), np.full(len(numbers) + 4, 1e-9)
    for _ in range(rounds):
        weights, pairs = values[:-4], values[-4:].reshape(2, 2)
        odds, joint = forest.log_odds(weights, pairs)
        miss = truth - 1 / (1 + np.exp(-odds))
        slope = np.append(np.bincount(forest.traits, miss[forest.nodes], len(numbers)), (told - joint[below].sum(axis=0)).ravel()) - penalty * values
        size += slope * slope
        values = values + rate * slope / np.sqrt(size)
    return ArticleModel(numbers, values[:-4], values[-4:].reshape(2, 2))


def extract_articles(pages: DataFrame, model: ArticleModel | None = None, html: str = "html") -> DataFrame:
    """``pages`` without ``html`` but with ``text``, the main text of the page.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and readers' comments.  Character references are decoded,
    white space within a block becomes one space, and blocks are joined by line
    breaks in page order.  A page that is NULL, empty or without main text gives
    an empty text.  An existing column ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train())
    kept = [f for f in pages.schema if f.name not in (html, "text")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType())])
    # Plain names on the way in: Spark takes a dot in a name for a field.
    rows = pages.select(*(F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(kept)), F.col(f"`{html}`").cast("string").alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = shared.value.texts(part.columns[-1].to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(extract, schema)
