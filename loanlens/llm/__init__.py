"""Preparing text for language-model training: one module per operator.

Every operator takes DataFrames and column names and returns a DataFrame with
its own real output (texts, spans, pieces, scores).  ``queries`` holds the
jobs ``(spark, folder) -> DataFrame`` over a folder of Parquet tables.
"""
