"""Jobs over a folder of Parquet tables, one per operator.

``documents`` holds ``doc_id``, ``text``, ``lang`` and ``source``; ``labels``
the ``quality`` of some documents; ``benchmark`` the ``item_id`` and ``text``
of evaluation items that training data must not contain.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (
    articles, decontaminate, fm_index, language, licences, merkle, packing, personal, quality, repetition, simhash, suffixes, winnowing,
)
from loanlens.llm.storage import stored


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def id_share(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` fixed shares, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], keep_ids=False)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, up to a fifth of its words edited."""
    docs, items = table(spark, folder, "documents", "doc_id", "text"), table(spark, folder, "benchmark", "item_id", "text")
    return decontaminate.find_leaks(docs, items)


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state, by their text or a notice."""
    return licences.find_licences(table(spark, folder, "documents", "doc_id", "text"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without strings of 400 bytes that stand more than once."""
    found = suffixes.drop_repeats(table(spark, folder, "documents", "doc_id", "text"), keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without runs of 35 words that stand more than once."""
    found = fm_index.drop_repeats(table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints, and how far an edit or another document moves them."""
    return winnowing.compare_with_edits(table(spark, folder, "documents", "doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang").withColumn("held_out", id_share(4, 2))
    model = language.train(docs.where(~F.col("held_out")))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of each document, learned from two thirds of the labels."""
    measured = stored(quality.with_statistics(table(spark, folder, "documents", "doc_id", "text")))
    measured = measured.withColumn("held_out", id_share(3, 1))
    labels = table(spark, folder, "labels", "doc_id", F.col("quality").alias("label")).where(~id_share(3, 1))
    model = quality.train_rules(measured.join(labels, "doc_id"))
    return measured.select("doc_id", "held_out", model.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, or words that give it away."""
    found = personal.find_personal_data(table(spark, folder, "documents", "doc_id", "text"))
    base = F.filter("spans", lambda s: s["rank"] < len(personal.PATTERNS))

    def count(kind: str) -> Column:
        rank = personal.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal.PATTERNS), F.sha2(personal.listed(base), 256).alias("base_sha256"), personal.listed(F.col("spans")).alias("spans")
    )


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = articles.extract_articles(table(spark, folder, "pages", "page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def manifest_check(docs: DataFrame) -> DataFrame:
    """Where each document stands in the manifest, and whether its text as received (``received_text``) still proves the root."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    received = {"received": merkle.digest(*columns, "received_text")}
    proofs = merkle.build(docs, [*columns, "text"], bring=received).proofs()
    return proofs.select(
        "doc_id", F.col("name").alias("leaf"), "subroot", "root", F.sha2(merkle.proof_names(F.col("proof")), 256).alias("proof_sha256"),
        merkle.fold(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def repetition_summary(docs: DataFrame) -> DataFrame:
    """The longest stretch of each document that repeats itself at least four times over, and checksums of all of them and of what is left."""
    found = repetition.collapse_repetition(docs)
    # Of equally long runs the first, then the one of smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
