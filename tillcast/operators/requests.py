"""Forecast requests built from the latest feature rows of every series.

A request carries the most recent ``lookback`` feature records of one
store, oldest first. Taking them is a per-store top-k (Spark plans a
``WindowGroupLimit`` below the window), so the later ``collect_list`` per
store is bounded by ``lookback`` rows whatever the store's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.schemas import FEATURE_ORDER, INT_FEATURES, LOOKBACK


def latest_rows(features: DataFrame, n: int = LOOKBACK, key: str = "store_id") -> DataFrame:
    """Each series' ``n`` latest rows; ``recency`` 1 is the latest."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col("date").desc()))
    ranked = features.withColumn("recency", rank).filter(F.col("recency") <= n)
    rest = [c for c in features.columns if c not in (key, "date")]
    return ranked.select(key, "date", F.col("recency").cast("int").alias("recency"), *rest)


def history_record(features: Sequence[str] = FEATURE_ORDER):
    """One feature row as a request record: flags and calendar fields as
    integers, the rest as doubles, in model order."""
    return F.struct(
        *[
            F.col(f).cast("int" if f in INT_FEATURES else "double").alias(f)
            for f in features
        ]
    )


def build_requests(
    features: DataFrame, lookback: int = LOOKBACK, key: str = "store_id"
) -> DataFrame:
    """One request per series: its latest ``lookback`` records oldest first,
    first and last date, record count and a ``short`` flag for series with
    fewer records. Short series are flagged, never dropped."""
    latest = latest_rows(features, lookback, key)
    packed = latest.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("date"), history_record().alias("r")))).alias(
            "dated"
        ),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    n = F.size("dated")
    return packed.select(
        key,
        "first_date",
        "last_date",
        n.cast("int").alias("n_records"),
        (n < lookback).alias("short"),
        F.transform("dated", lambda d: d["r"]).alias("history"),
    )


def request_bodies(requests: DataFrame, key: str = "store_id") -> DataFrame:
    """JSON request bodies ``{"history": [...]}`` for series with full history."""
    full = requests.filter(~F.col("short"))
    return full.select(
        key,
        "first_date",
        "last_date",
        F.to_json(F.struct(F.col("history"))).alias("body"),
    )
