"""A loan book folder as lazily read, copy-collapsed DataFrames.

Every report reads through a :class:`Book`.  Delivered ``customers`` and
``loans`` may hold re-delivered copies (rows equal in their id); the book
projects the columns a report needs first and then keeps one row per id,
so the de-duplicating shuffle moves only those columns.  Because copies are
equal in every column, a ``distinct`` over the projection keeps exactly one
row per id; it plans as a hash aggregate with partial aggregation, where a
keep-first-per-key aggregate over text columns would need a sort.  A book written by
the load job is already distinct: open it with ``distinct=True`` and the
shuffle is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources import catalog
from loanlens.sources.tables import COPY_KEYS, SCHEMAS, read_table


class Book:
    def __init__(self, spark: SparkSession, folder: str, distinct: bool = False):
        self.spark = spark
        self.folder = folder
        self.distinct = distinct

    def raw(self, name: str) -> DataFrame:
        """A table exactly as stored, copies included."""
        return read_table(self.spark, self.folder, name)

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """A table with repeated-id copies collapsed, optionally projected."""
        df = self.raw(name)
        key = COPY_KEYS.get(name)
        if columns is not None:
            cols = list(columns)
            if key and key not in cols:
                cols = [key] + cols
            df = df.select(*cols)
        if key and not self.distinct:
            df = df.distinct()
        return df

    def loans(self, *columns: str) -> DataFrame:
        return self.table("loans", columns or None)

    def customers(self, *columns: str) -> DataFrame:
        return self.table("customers", columns or None)


class CatalogBook(Book):
    """The clean tables the load job wrote to a catalog schema.

    They hold one row per id already, so no copy-collapsing shuffle runs.
    Columns come back in their declared order and types, as from a folder.
    """

    def __init__(self, spark: SparkSession, schema: str):
        super().__init__(spark, folder=schema, distinct=True)
        self.schema = schema

    def raw(self, name: str) -> DataFrame:
        df = self.spark.table(catalog.qualified(self.schema, name))
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
