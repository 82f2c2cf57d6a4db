"""Whole-panel helpers: choosing series, ordering and appending panels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_series(df: DataFrame, ids: Iterable, key: str = "store_id") -> DataFrame:
    """Keep the rows of the chosen series. The filter reaches the Parquet
    scan as an ``In`` predicate, so other series are skipped on read."""
    return df.filter(F.col(key).isin(list(ids)))


def sort_panel(df: DataFrame, keys: Sequence[str] = ("store_id",)) -> DataFrame:
    """Order rows by series, then date, across the whole result (a range
    shuffle); for files ordered within each output file, use
    ``sortWithinPartitions`` instead."""
    return df.orderBy(*keys, "date")


def append_frames(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
