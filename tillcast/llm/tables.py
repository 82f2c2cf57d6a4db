"""Intermediate tables of the operators, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table and reads it back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
