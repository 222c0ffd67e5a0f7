"""Session-catalog helpers: schemas, table writes, views and previews.

Each save writes its rows to a folder of its own and then points the table at
it, so a rerun replaces partial output instead of appending to it, also in a
new session that shares only the files.  Earlier folders are left to the
warehouse's own clean-up.  Parquet is the default format; any format Spark can
write is accepted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Table property that marks a table as written by this library.
OWNER = "loanlens.saved"


def ensure_schema(spark: SparkSession, name: str, comment: str | None = None) -> None:
    """Create the schema if it is missing and set its comment."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")
    if comment:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"ALTER SCHEMA `{name}` SET DBPROPERTIES ('comment' = '{escaped}')")


def qualified(schema: str | None, table: str) -> str:
    return f"`{schema}`.`{table}`" if schema else f"`{table}`"


def location(spark: SparkSession, schema: str | None) -> str:
    """The folder that holds a schema's tables."""
    return spark.catalog.getDatabase(schema or spark.catalog.currentDatabase()).locationUri.rstrip("/")


def save(df: DataFrame, schema: str | None, table: str, fmt: str = "parquet") -> DataFrame:
    """Replace ``schema.table`` with ``df`` and return the written table."""
    spark = df.sparkSession
    path = f"{location(spark, schema)}/{table}-{uuid.uuid4().hex}"
    df.write.format(fmt).save(path)
    return point(spark, schema, table, path, fmt)


def point(spark: SparkSession, schema: str | None, table: str, path: str, fmt: str = "parquet", columns: StructType | None = None) -> DataFrame:
    """Let ``schema.table`` stand for the files in ``path`` and return it.

    ``columns`` are read from the files unless given, as they must be where there may be none.
    """
    name = qualified(schema, table)
    declared = "(" + ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns) + ")" if columns else ""
    forget(spark, schema, [table])
    spark.sql(f"CREATE TABLE {name} {declared} USING {fmt} LOCATION '{path}' TBLPROPERTIES ('{OWNER}' = 'true')")
    return spark.table(name)


def forget(spark: SparkSession, schema: str | None, tables: Iterable[str]) -> None:
    """Drop the catalog entries of tables saved earlier; their files stay.

    A table that this library did not save is not its to replace: that is an error.
    """
    for table in tables:
        if table_exists(spark, schema, table):
            name = qualified(schema, table)
            if OWNER not in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
                raise ValueError(f"{name} was not written by loanlens; choose another schema")
            spark.sql(f"DROP TABLE {name}")


def table_exists(spark: SparkSession, schema: str | None, table: str) -> bool:
    return spark.catalog.tableExists(f"{schema}.{table}" if schema else table)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames under short names for SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def preview(df: DataFrame, n: int = 5) -> tuple[list[str], int, list]:
    """Column names, row count and the first ``n`` rows of a table."""
    return df.columns, df.count(), df.limit(n).collect()
