"""Calendar, lag and trailing-mean features over each series.

Frames count rows, not calendar days: when a store misses a day, ``lag_7``
reaches further back than a week. Every column looks only backwards, so a
later day never changes an earlier row.

All features of one series share one window specification, so Spark plans
one shuffle on the series key, one sort and one window operator. A window
partition holds one series' days, which grows with the calendar, not with
the raw data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import day_of_week, month_of_year


def series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def window_features(
    totals: DataFrame,
    keys: Sequence[str] = ("store_id",),
    value: str = "total_units",
    lags: Sequence[int] = (1, 7),
    means: Sequence[int] = (7, 28),
) -> DataFrame:
    """Add ``dow``, ``month``, ``lag_n`` and ``roll_mean_n`` to daily totals.

    ``roll_mean_n`` averages up to ``n`` rows immediately before the current
    one; the current row is excluded and shorter frames are accepted.
    Needs one row per series and date.
    """
    keys = list(keys)
    w = series_window(keys)
    return totals.select(
        *keys,
        "date",
        value,
        "any_promo",
        day_of_week(F.col("date")).alias("dow"),
        month_of_year(F.col("date")).alias("month"),
        *[F.lag(value, n).over(w).alias(f"lag_{n}") for n in lags],
        *[F.avg(value).over(w.rowsBetween(-n, -1)).alias(f"roll_mean_{n}") for n in means],
    )


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Drop rows with a null in any column: each series' first rows, whose
    longest lag does not exist yet."""
    return features.dropna()
