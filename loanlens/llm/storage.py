"""Rows carried whole, and intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.session import checkpoint_dir


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that columns added beside it clash with none of them."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet beside the checkpoints and read back.

    Later steps start from the files, so a lost executor costs no more than
    reading them again, and Spark knows their size when it plans joins.  The
    session deletes the folder when it ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
