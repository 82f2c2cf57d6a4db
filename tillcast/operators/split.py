"""Chronological train/test split with one global cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.schemas import LOOKBACK


def split_cutoff(features: DataFrame, holdout_days: int = 60):
    """The latest date over all series minus ``holdout_days``, or None for
    no rows: one global aggregate (a partial per task) returning one value."""
    return features.agg(F.date_sub(F.max("date"), holdout_days).alias("cutoff")).first()["cutoff"]


def chronological_split(
    features: DataFrame, holdout_days: int = 60, key: str = "store_id"
) -> DataFrame:
    """Label rows ``train`` up to the cutoff and ``test`` after it.

    The cutoff is the same for every series. It is computed first and used
    as a literal date, so filters on the split reach the input as plain date
    predicates, and the rows keep their partitioning by series. Callers
    should pass materialised features, since the cutoff reads them once
    before the split does.
    """
    cutoff = F.lit(split_cutoff(features, holdout_days)).cast("date")
    return features.select(
        *features.columns,
        F.when(F.col("date") <= cutoff, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        cutoff.alias("cutoff"),
    )


def split_summary(
    split: DataFrame, lookback: int = LOOKBACK, key: str = "store_id"
) -> DataFrame:
    """Rows and model sequences on each side of the split, both sides always.

    A train row yields a sequence when ``lookback`` train rows precede it in
    its series; a test row when ``lookback`` feature rows of either side do.
    Train rows all precede test rows, so both reduce to the row number
    within the series exceeding ``lookback``: one window over the existing
    series partitioning, then one global aggregate.
    """
    rn = F.row_number().over(Window.partitionBy(key).orderBy("date"))
    numbered = split.select("split", (rn > lookback).alias("has_history"))
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    counts = numbered.agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(is_train & F.col("has_history")).alias("train_sequences"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & F.col("has_history")).alias("test_sequences"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("train").alias("split"),
                    F.col("train_rows").cast("bigint").alias("rows"),
                    F.col("train_sequences").cast("bigint").alias("sequences"),
                ),
                F.struct(
                    F.lit("test").alias("split"),
                    F.col("test_rows").cast("bigint").alias("rows"),
                    F.col("test_sequences").cast("bigint").alias("sequences"),
                ),
            )
        )
    )
