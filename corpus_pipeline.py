"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run``
writes every result once and hands it to the next stage, so a lost executor or
a stopped run costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import decontaminate, language, packing, personal, simhash
from loanlens.llm.storage import stored, whole_row

#: A text is kept unless its n-grams are less usual than this in the language found (natural logarithms per n-gram).
LEAST_FIT = -1.0


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter or in no known language; the others keep their columns."""
    found = language.identify(docs.select(whole_row(docs).alias("row"), "text"), language.train(docs))
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_fit") >= LEAST_FIT)
    return found.where(known).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the remaining texts into training sequences, with their token ids."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; the packed pieces of the documents kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
