"""Store-day features as they were known the day after each date.

Training on today's table would let a model see sales that were loaded or
corrected long after the day it forecasts from. Here a row counts for a date
only once it was loaded, at the latest by noon (UTC) of the day after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.calendar import day_of_week, month_of_year
from tillcast.operators.cleaning import clean_sales
from tillcast.schemas import FEATURE_COLUMNS
from tillcast.session import ship_code
from tillcast.sources.tables import read_raw_units

DAY = 86_400_000_000  # microseconds
#: From the start of a date to noon of the next day.
LOAD_LIMIT = DAY * 3 // 2

KNOWN_SCHEMA = (
    "store_id bigint, day int, total_units double, any_promo int, "
    "lag_1 double, lag_7 double, roll_mean_7 double, roll_mean_28 double"
)


def loaded_parts(raw: DataFrame) -> DataFrame:
    """Kept units per store and date, in parts by ``known``, the first date
    whose load limit they met (both dates as days since 1970)."""
    late = F.unix_micros("loaded_at") - LOAD_LIMIT
    first = ((late - F.pmod(late, F.lit(DAY))) / DAY).cast("int") + 1
    return clean_sales(raw).groupBy(
        "store_id", F.unix_date("date").alias("day"), F.greatest(first, F.unix_date("date")).alias("known")
    ).agg(F.sum("units_sold").alias("units"), F.max("promo_flag").alias("promo"))


def _known_rows(parts: pd.DataFrame) -> Iterator[tuple]:
    parts = parts.sort_values(["known", "day"])
    days, slot = np.unique(parts["day"].to_numpy(), return_inverse=True)
    units, promo = parts["units"].to_numpy(float), parts["promo"].to_numpy(float)
    total, any_promo, seen = np.zeros(len(days)), np.full(len(days), np.nan), np.zeros(len(days), bool)
    done = 0
    for i, end in enumerate(np.searchsorted(parts["known"].to_numpy(), days, side="right")):
        new = slot[done:end]
        np.add.at(total, new, units[done:end])
        np.fmax.at(any_promo, new, promo[done:end])
        seen[new] = True
        done = end
        before = total[:i][seen[:i]][-28:]
        if seen[i] and len(before) >= 7 and not np.isnan(any_promo[i]):
            yield days[i], total[i], int(any_promo[i]), before[-1], before[-7], before[-7:].mean(), before.mean()


def known_features(raw: DataFrame) -> DataFrame:
    """Feature rows of raw units, each from what was loaded by its own limit.

    Every date has its own view of all earlier ones, which no single window
    can express. Units are totalled by store, date and load day before the
    shuffle, so one store's group is bounded by the calendar and the delays of
    its loads, not by its sales. One pass over its dates then keeps the totals
    known so far.
    """
    def of_store(parts: pd.DataFrame) -> pd.DataFrame:
        rows = pd.DataFrame(_known_rows(parts), columns=[
            "day", "total_units", "any_promo", "lag_1", "lag_7", "roll_mean_7", "roll_mean_28"])
        rows.insert(0, "store_id", parts["store_id"].iloc[0])
        return rows

    ship_code()
    known = loaded_parts(raw).groupBy("store_id").applyInPandas(of_store, KNOWN_SCHEMA)
    dated = known.withColumn("date", F.date_from_unix_date("day"))
    return dated.withColumns({"dow": day_of_week(F.col("date")), "month": month_of_year(F.col("date"))}).select(
        *FEATURE_COLUMNS
    )


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return known_features(read_raw_units(spark, tables_dir))
