"""Find and remove personal data, with built-in column functions only.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  Words
can give a person away too: a name that always stands beside the same address
reveals it.  Following information-theoretic sanitisation, the corpus tells how
strongly: a word discloses an entity if meeting the word yields most of the
information that meeting the entity itself would.  Such words are generalised
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored, whole_row

#: Kinds in the order in which spans with the same start are listed. The
#: possessive quantifiers keep long runs of digits or labels from deep recursion.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this has no match, and costs no search with the pattern.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
TERM = "term"
KINDS = [*PATTERNS, TERM]
#: Places in code points, the text found, and the same places in bytes.
MATCHES = "array<struct<start:bigint,stop:bigint,found:string,first:int,last:int>>"
CONTEXT_WORDS = 5
CONTEXT_CHARS = 100
WORD = r"\p{L}{4,40}"
#: Items that a fold takes at a time: what it has put out is copied at each step.
BLOCK = 256


def fold(items: Column, state: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """An array of ``kind`` from an array of ``items``, taken in order with a state handed on.

    ``step`` gives, for the state and an item, the next state, whether the item
    puts something out, and what.  Items are taken in blocks, so the time grows
    hardly faster than their number.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(done: Column, item: Column) -> Column:
        after, puts, value = step(done["state"], item)
        return F.struct(after.alias("state"), F.when(puts, F.array_append(done["out"], value)).otherwise(done["out"]).alias("out"))

    def block(done: Column, part: Column) -> Column:
        inner = F.aggregate(part, F.struct(done["state"].alias("state"), none.alias("out")), one)
        return F.transform(F.array(inner), lambda x: F.struct(x["state"].alias("state"), F.array_append(done["out"], x["out"]).alias("out")))[0]

    # Bound by a lambda, so that the items are worked out once and not for each block.
    blocks = F.transform(F.array(items), lambda own: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(own) / BLOCK).cast("int") - 1, F.lit(0))), lambda b: F.slice(own, b * BLOCK + 1, BLOCK)))[0]
    begin = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.flatten(F.aggregate(blocks, begin, block, lambda done: done["out"]))


def located(text: Column, pattern: Column) -> Column:
    """Leftmost non-overlapping matches as ``MATCHES``."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))

    def step(at: Column, pair: Column) -> tuple[Column, Column, Column]:
        start, first = at["start"] + F.length(pair["gap"]), at["first"] + F.octet_length(pair["gap"])
        stop, last = start + F.length(pair["found"]), first + F.octet_length(pair["found"])
        hit = F.struct(start.alias("start"), stop.alias("stop"), pair["found"].alias("found"), first.alias("first"), last.alias("last"))
        # The last gap has no match after it.
        return F.struct(F.coalesce(stop, start).alias("start"), F.coalesce(last, first).alias("first")), pair["found"].isNotNull(), hit

    begin = F.struct(F.lit(0).cast("bigint").alias("start"), F.lit(0).alias("first"))
    return fold(pairs, begin, MATCHES[6:-1], step)


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1)))
    return F.aggregate(figures, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return ~F.exists(F.split(found, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) > 3) | (F.lpad(F.ltrim(p, F.lit("0")), 3, "0") > "255"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_matches(text: Column, kind: str) -> Column:
    """Valid matches of one kind as (start, stop, found)."""
    hits = F.filter(located(text, F.lit(PATTERNS[kind])), lambda h: valid(kind, h["found"]))
    possible = F.contains(text, F.lit(NEEDS[kind])) if NEEDS[kind] else text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")
    return F.when(possible, hits).otherwise(F.array().cast(MATCHES))


def with_base_spans(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text, email, ip, card, phone): the matches of each kind."""
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    return rows.select("doc_id", "text", *(base_matches(F.col("text"), k).alias(k) for k in PATTERNS))


def contexts(found: DataFrame) -> DataFrame:
    """(entity, copy, term): the words up to five before and after each match, once for each different text."""

    def side(raw: Column, begin: Column, stop: Column, last: bool) -> Column:
        """Words of the 100 characters before or after; a character has four bytes at most."""
        near = F.substring(raw, begin + 1, stop - begin).cast("string")
        near = F.right(near, F.lit(CONTEXT_CHARS)) if last else F.left(near, F.lit(CONTEXT_CHARS))
        return F.regexp_extract_all(F.lower(near), F.lit(WORD), F.lit(0))

    def entities(raw: Column, kind: str) -> Column:
        def entity(hit: Column) -> Column:
            before = side(raw, F.greatest(hit["first"] - (4 * CONTEXT_CHARS + 4), F.lit(0)), hit["first"], True)
            after = side(raw, hit["last"], hit["last"] + (4 * CONTEXT_CHARS + 4), False)
            near = F.concat(F.slice(before, F.greatest(F.size(before) - (CONTEXT_WORDS - 1), F.lit(1)), CONTEXT_WORDS), F.slice(after, 1, CONTEXT_WORDS))
            return F.struct(F.concat(F.lit(f"{kind}:"), F.lower(hit["found"])).alias("entity"), F.array_distinct(near).alias("terms"))

        return F.transform(kind, entity)

    # The words are taken before matches become rows, so no text is copied for each of its matches.
    every = F.transform(F.array(F.col("text").cast("binary")), lambda raw: F.concat(*(entities(raw, k) for k in PATTERNS)))[0]
    met = found.where(F.greatest(*(F.size(k) for k in PATTERNS)) > 0).select("copy", F.explode(every).alias("e"))
    return met.select("e.entity", "copy", F.explode("e.terms").alias("term")).distinct()


def few(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``rows``, words of 40 letters or numbers, to be broadcast if there are at most ``most``; Spark shuffles more."""
    return F.broadcast(rows) if rows.count() <= most else rows


def surely(hits: Column, trials: Column) -> Column:
    """The share that ``hits`` of ``trials`` prove with 95 % confidence (lower Wilson bound)."""
    share, z = hits / trials, 1.645
    spread = z * F.sqrt(share * (1 - share) / trials + z * z / (4 * trials * trials))
    return (share + z * z / (2 * trials) - spread) / (1 + z * z / trials)


def disclosing_terms(found: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, copy, terms): the words of each document that disclose an entity.

    With p estimated from the share of different texts, a word t discloses an
    entity e if ``PMI(e; t) >= threshold * -log p(e)``.  For p(e|t) counts what
    the texts with t prove: a word met once beside e says less than one that
    stands there each time, but an entity met once can be disclosed too.
    Copies of a text count once on both sides.
    """
    found = found.withColumn("copy", F.xxhash64("text"))
    beside = stored(contexts(found))
    joint = beside.groupBy("entity", "term").agg(F.count("*").alias("together"))
    entities = beside.select("entity", "copy").distinct().groupBy("entity").agg(F.count("*").alias("entity_texts"))
    copies = stored(found.groupBy("copy").agg(F.count("*").alias("copies")))
    size = copies.count()
    words = found.select("doc_id", "copy", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
    # Only counts of the words beside entities leave the tasks that read the texts.
    near = words.join(few(beside.select("term").distinct()), "term").join(few(copies.where("copies > 1")), "copy", "left")
    often = near.groupBy("term").agg(F.round(F.sum(F.coalesce(1 / F.col("copies"), F.lit(1.0)))).alias("texts"))
    rated = joint.join(often, "term").join(entities, "entity")
    # PMI / -log p(e) = 1 - log p(e|t) / log p(e)
    chance = surely(F.col("together"), F.greatest("texts", "together"))
    rare = F.log(F.least(F.col("entity_texts") / F.lit(float(max(size, 1))), F.lit(0.999999)))
    telling = stored(rated.where(1 - F.log(chance) / rare >= threshold).select("term").distinct())
    return words.join(few(telling), "term").groupBy("doc_id", "copy").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def all_spans(text: Column, matches: dict[str, Column], terms: Column) -> Column:
    """Sorted (start, rank, stop, first, last) of the base matches and of every place of ``terms``."""
    any_term = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
    places = F.when(terms.isNotNull(), located(text, any_term)).otherwise(F.array().cast(MATCHES))

    def spans(hits: Column, kind: str) -> Column:
        rank = F.lit(KINDS.index(kind))
        return F.transform(hits, lambda h: F.struct(h["start"], rank.alias("rank"), h["stop"], h["first"], h["last"]))

    return F.sort_array(F.concat(*(spans(hits, kind) for kind, hits in (matches | {TERM: places}).items())))


def find_personal_data(
    docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, text, spans): spans as (start, rank, stop), sorted; ``KINDS[rank]`` names the kind.

    Positions count code points, ``stop`` excluded.  A NULL text is empty and
    has no span.  Spans of different kinds may overlap.
    """
    found = with_base_spans(docs, doc_id, text)
    terms = disclosing_terms(found, threshold).select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "terms")
    joined = found.join(terms, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_copy")), "left")
    spans = all_spans(F.col("text"), {k: F.col(k) for k in PATTERNS}, F.col("terms"))
    spans = F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["stop"]))
    return joined.select("doc_id", "text", spans.alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["stop"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in capitals; overlapping ones by the first's."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def clean(raw: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column, Column]:
            gap = F.substring(raw, at + 1, span["first"] - at).cast("string")
            return F.greatest(at, span["last"]), span["first"] >= at, F.concat(gap, names[span["rank"]])

        end = F.array_max(F.transform(spans, lambda s: s["last"]))
        return F.concat(F.array_join(fold(spans, F.lit(0), "string", step), ""), F.substring(raw, end + 1, F.octet_length(raw)).cast("string"))

    return F.when(F.size(spans) > 0, F.transform(F.array(text.cast("binary")), clean)[0]).otherwise(text)


def redact(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing words replaced; a NULL text stays NULL.

    A column ``n_chars`` is brought up to date if there is one.
    """
    rows = docs.select(whole_row(docs).alias("row"), F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    found = rows.select("*", *(base_matches(F.col("text"), k).alias(k) for k in PATTERNS))
    terms = disclosing_terms(found.drop("row"), threshold).select(F.col("doc_id").alias("own_id"), F.col("copy").alias("own_copy"), "terms")
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.xxhash64("text") == F.col("own_copy"))
    joined = found.join(terms, same, "left")
    # Stored as a column first: the text is built from it in several places.
    spans = joined.select("row", "text", all_spans(F.col("text"), {k: F.col(k) for k in PATTERNS}, F.col("terms")).alias("spans"))
    clean = spans.select("row", redacted(F.col("text"), F.col("spans")).alias("clean"))
    new = {text: F.when(F.col("row").getField(text).isNotNull(), F.col("clean")).cast(docs.schema[text].dataType)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("row").getField(text).isNotNull(), F.length("clean")).cast(docs.schema["n_chars"].dataType)
    return clean.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))
