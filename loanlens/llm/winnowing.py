"""Fingerprint documents by winnowing, with built-in column functions only.

A text's words are hashed in runs of ``gram``; of every ``window`` neighbouring
runs the smallest hash is kept, the rightmost if several are equal, with its
position.  Two texts that share ``gram + window - 1`` words in a row therefore
share a kept hash, and shared runs of fewer than ``gram`` words never count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 12
#: South-East Asian letters, kana and Chinese characters stand without spaces: each is a word.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"
WORD = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+|[{UNSPACED}]"
_LAST = (1 << 31) - 1


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    low = F.lower(text)
    spaced = F.array_remove(F.split(low, r"[^\p{L}\p{N}]+"), "")
    return F.when(text.rlike(f"[{UNSPACED}]"), F.regexp_extract_all(low, F.lit(WORD), F.lit(0))).otherwise(spaced)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Kept hashes in order of position, each as ``hash * 2**31 + (2**31 - 1 - position)``.

    A text with fewer words than ``gram`` has one hash of all its words, one
    without any word a hash of the text itself, and an empty text none.
    """

    def marked(run: Column, at: Column) -> Column:
        # The larger a position, the smaller the value: equal hashes give the rightmost.
        return F.shiftleft(F.xxhash64(run).bitwiseAND(F.lit((1 << 32) - 1)), 31) + (F.lit(_LAST) - at).cast("long")

    def minima(runs: Column) -> Column:
        count = F.greatest(F.size(runs) - (window - 1), F.lit(1))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), count), lambda i: F.array_min(F.slice(runs, i, window))))

    def of_words(words: Column) -> Column:
        count = F.greatest(F.size(words) - (gram - 1), F.lit(1))
        runs = F.transform(F.sequence(F.lit(1), count), lambda i: marked(F.slice(words, i, gram), i - 1))
        return F.when(F.size(words) > 0, let(runs, minima)).otherwise(F.array(marked(text, F.lit(0))))

    return F.when(F.length(text) > 0, let(words_of(text), of_words)).otherwise(F.array().cast("array<long>"))


def hashes(marks: Column) -> Column:
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, 31)))


def positions(marks: Column) -> Column:
    """For each kept hash the word, counted from 0, at which its run starts."""
    return F.transform(marks, lambda m: (F.lit(_LAST) - m.bitwiseAND(F.lit(_LAST))).cast("int"))


def as_string(marks: Column) -> Column:
    """Kept hashes as 8 hex digits each, in order of position."""
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.lower(F.hex(F.shiftright(m, 31))), 8, "0")), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes as a part of all, from 0 to 1 (Dice); 1 for two without any."""
    total = F.size(a) + F.size(b)
    return F.when(total > 0, 2.0 * F.size(F.array_intersect(a, b)) / total).otherwise(1.0)


def with_next(docs: DataFrame, columns: list[str], order: str = "doc_id") -> DataFrame:
    """``docs`` with ``next_<column>`` of the row with the next smaller ``order``; the last gets the first's.

    The rows are dealt into ranges of ``order`` and each range also gets the
    first row of the range after it, so no task sees more than its range.
    NULLs come after all values, and rows of equal ``order`` are put in order
    by a hash of their values.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(k + 1) / ranges for k in range(ranges)]
    key = F.coalesce(F.col(order), F.lit(-(1 << 63)).cast("long"))
    # As many numbers as there are ranges: each range's largest value.
    found = docs.agg(F.percentile_approx(key, shares, 20 * ranges + 10_000), F.max(key)).first()
    ends = sorted({*(found[0] or []), *([] if found[1] is None else [found[1]])}) or [0]
    limits = F.array(*(F.lit(e).cast("long") for e in ends))
    own = F.size(F.filter(limits, lambda e: e < F.col("_key")))
    border = F.when(F.array_contains(limits, F.col("_key")), F.array(F.struct(((own + 1) % len(ends)).alias("range"), F.lit(1).alias("extra"))))
    places = F.concat(F.array(F.struct(own.alias("range"), F.lit(0).alias("extra"))), F.coalesce(border, F.array().cast("array<struct<range:int,extra:int>>")))
    dealt = docs.withColumn("_key", key).withColumn("_tie", F.xxhash64(*docs.columns)).withColumn("_place", F.explode(places))
    after = Window.partitionBy("_place.range").orderBy("_place.extra", F.desc("_key"), "_tie")
    joined = dealt.select("*", *(F.lead(c).over(after).alias(f"next_{c}") for c in columns))
    return joined.where("_place.extra = 0").drop("_key", "_tie", "_place")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text, and how they respond to an edit and to another document.

    The edited text has the last third of the characters replaced by the
    beginning of the next document, by descending id.  Columns: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next`` and ``positions``.  A NULL text counts as
    empty.  A single document is its own next one.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("marks", winnow(F.col("text"))), ["text", "marks"])
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - third), F.substring(F.col("next_text"), F.lit(1), third))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "marks", "next_marks", edited.alias("edited"))
    rows = rows.select("*", winnow(F.col("edited")).alias("edited_marks"))
    own = hashes(F.col("marks"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_string(F.col("marks")).alias("fingerprint"),
        as_string(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(own, hashes(F.col("edited_marks"))).alias("near_edited"),
        likeness(own, hashes(F.col("next_marks"))).alias("near_next"),
        positions(F.col("marks")).alias("positions"),
    )
