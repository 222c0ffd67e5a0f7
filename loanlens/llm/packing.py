"""Pack documents into training sequences of a fixed number of tokens.

The corpus counts as one long run of tokens, each document followed by an end
id, and is cut every ``length`` tokens.  Two passes give every document its
place in that run: the first adds up tokens within each partition, the second
adds the totals of the partitions before.  Only the last sequence of the
corpus can be shorter than the others.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

VOCABULARY = "byte_bpe_50k"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of ``<folder>/byte_bpe_50k.json``, without added special tokens.

    Texts are encoded from the same vocabulary's rank file, which gives the
    same ids several times as fast.  Texts that spell out a special token go
    to the tokenizer itself, which knows that token's id.  The files are read
    once, where the object is made, and travel with it to the executors.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, f"{VOCABULARY}.json"), encoding="utf-8") as f:
            self.definition = f.read()
        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as f:
            self.ranks = f.read()
        self.special = [t["content"] for t in json.loads(self.definition)["added_tokens"]]

    def load(self):
        """A function from a text to its ids as little-endian unsigned 32-bit integers."""
        fast, exact, special = _fast(self.ranks), _exact(self.definition), self.special

        def encode(text: str) -> bytes:
            if any(s in text for s in special):
                ids = exact.encode(text, add_special_tokens=False).ids
            else:
                ids = fast.encode_ordinary(text)
            return np.array(ids, "<u4").tobytes()

        return encode


@cache
def _fast(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(
        VOCABULARY, pat_str=SPLIT, special_tokens={}, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}
    )


@cache
def _exact(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def tokenise(docs: DataFrame, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text and the tokens before it in its partition."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(folder))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, part, before = encoder.value.load(), TaskContext.get().partitionId(), 0
        for batch in batches:
            # A few documents at a time: a batch may hold many long texts.
            for at in range(0, batch.num_rows, 256):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                tokens = [to_ids(t or "") + end for t in texts]
                counts = np.fromiter((len(t) // 4 for t in tokens), np.int64, len(tokens))
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(ids, pa.int64()),
                        "part": pa.array([part] * len(ids), pa.int32()),
                        "before": starts,
                        "doc_tokens": counts,
                        "ids": pa.array(tokens, pa.binary()),
                    }
                )

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(
        encode, "doc_id long, part int, before long, doc_tokens long, ids binary"
    )


def piece_ids(start: Column, length: Column) -> Column:
    """The bytes of ``length`` ids from position ``start`` of column ``ids``."""
    return F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int"))


def pack(
    docs: DataFrame, tokenizers: str, length: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens`` (with the end id),
    ``sequence_id``, ``offset`` (place in the sequence) and, with
    ``keep_ids``, ``ids``: the piece's ids as little-endian unsigned 32-bit
    integers.  A NULL or empty text is one end id.  Repeated documents are
    packed as often as they come.  An empty table gives no pieces.
    """
    tokens = stored(tokenise(docs, tokenizers, end_id, doc_id, text))
    # One row per partition of the input, however many documents there are.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("at", F.col("base") + F.col("before"))

    def piece(sequence: Column) -> Column:
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        size = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens")) - start
        parts = [
            start.alias("start"),
            size.alias("length"),
            F.crc32(piece_ids(start, size)).alias("ids_crc32"),
            F.col("doc_tokens"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
        ]
        return F.struct(*parts, *([piece_ids(start, size).alias("ids")] if keep_ids else []))

    first = F.floor(F.col("at") / length)
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)
    pieces = F.transform(F.sequence(first, last), piece)
    return placed.select("doc_id", F.explode(pieces).alias("piece")).select("doc_id", "piece.*")
