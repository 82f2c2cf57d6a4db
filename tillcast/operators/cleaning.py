"""Cleaning raw unit sales and auditing what cleaning removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.cleaning import is_missing, is_nan, is_negative, is_usable


def clean_sales(raw: DataFrame, value: str = "units_sold") -> DataFrame:
    """Keep rows whose ``value`` is present, not NaN and at least zero.

    Nothing is imputed or deduplicated: repeats, restatements and rows for
    unknown SKUs pass unchanged. The null and sign tests are pushed into the
    Parquet scan; only the NaN test runs after it.
    """
    return raw.filter(is_usable(F.col(value)))


def audit_columns(value: str = "units_sold") -> list[Column]:
    """Aggregates for the cleaning audit, for ``agg`` or ``observe``."""
    v = F.col(value)
    return [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_usable(v)).alias("kept_rows"),
        F.count_if(is_missing(v)).alias("null_rows"),
        F.count_if(is_nan(v)).alias("nan_rows"),
        F.count_if(is_negative(v)).alias("negative_rows"),
    ]


def finish_audit(counts: DataFrame) -> DataFrame:
    """Derive dropped rows and the dropped share from the raw counts."""
    dropped = F.col("raw_rows") - F.col("kept_rows")
    return counts.select(
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("kept_rows").cast("bigint").alias("kept_rows"),
        dropped.cast("bigint").alias("dropped_rows"),
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("nan_rows").cast("bigint").alias("nan_rows"),
        F.col("negative_rows").cast("bigint").alias("negative_rows"),
        F.try_divide(dropped.cast("double"), F.col("raw_rows").cast("double")).alias(
            "dropped_share"
        ),
    )


def cleaning_audit(raw: DataFrame, value: str = "units_sold") -> DataFrame:
    """One row: raw, kept and dropped counts by reason, and the dropped share.

    A single global aggregate, so every task counts its own rows and only one
    partial row per task is shuffled. Empty input still gives one row.
    """
    return finish_audit(raw.select(value).agg(*audit_columns(value)))
