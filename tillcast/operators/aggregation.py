"""Daily totals per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_totals(
    clean: DataFrame,
    keys: Sequence[str] = ("store_id",),
    value: str = "units_sold",
    promo: str = "promo_flag",
) -> DataFrame:
    """Sum units and take the largest promotion flag per series and date.

    Runs after cleaning, so a dropped row's promotion is lost with it. The
    aggregate is planned as a partial (map-side) aggregate before the shuffle:
    a store holding a third of all raw rows still ships at most one partial
    row per date and task, never its raw rows.
    """
    keys = list(keys)
    return clean.groupBy(*keys, "date").agg(
        F.sum(value).cast("double").alias("total_units"),
        F.max(promo).cast("int").alias("any_promo"),
    )
