"""Forecasts of several days ahead with the next-day model.

Each forecast joins its store's history as a day without a promotion, and the
next day is forecast from there. All steps run in one pass over Arrow batches:
a batch's histories are arrays that take in one day after another.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.model.scoring import forward_blocks
from tillcast.model.state import ModelState
from tillcast.model.threads import use_task_cores
from tillcast.operators.requests import history_record, latest_rows
from tillcast.operators.split import split_cutoff
from tillcast.operators.windows import drop_incomplete
from tillcast.plans.features import build_windows
from tillcast.plans.forecasting import deployed_state, scaled_history
from tillcast.session import cut_lineage, ship_code
from tillcast.sources.tables import read_raw_units

LONGEST_MEAN = 28


def with_history(windows: DataFrame, lookback: int) -> DataFrame:
    """Store-day windows with ``lookback`` feature rows up to their own day, and
    these rows (``history``) and the latest daily totals, oldest first."""
    days = Window.partitionBy("store_id").orderBy("date")
    record = F.when(F.col("lag_7").isNotNull(), history_record())
    return windows.select(
        "store_id",
        F.col("date").alias("last_date"),
        F.collect_list("total_units").over(days.rowsBetween(1 - LONGEST_MEAN, 0)).alias("totals"),
        F.collect_list(record).over(days.rowsBetween(1 - lookback, 0)).alias("history"),
    ).filter(F.size("history") == lookback)


def next_record(totals: np.ndarray, known: np.ndarray, forecast: np.ndarray, date: np.ndarray) -> dict[str, np.ndarray]:
    """Features of a forecast day, from the daily totals before it. Rows know
    only their latest ``known`` totals; the others are zero."""

    def mean(n: int) -> np.ndarray:
        return totals[:, -n:].sum(1) / np.minimum(known, n)

    return {
        "total_units": forecast,
        "any_promo": np.zeros(len(forecast)),
        "dow": (date.astype(np.int64) + 4) % 7 + 1,
        "month": date.astype("datetime64[M]").astype(np.int64) % 12 + 1,
        "lag_1": totals[:, -1],
        "lag_7": totals[:, -7],
        "roll_mean_7": mean(7),
        "roll_mean_28": mean(LONGEST_MEAN),
    }


def forecast_ahead(rows: DataFrame, state: ModelState, days: int = 7) -> DataFrame:
    """``(store_id, last_date, date, step, predicted_units)``: forecasts of the
    ``days`` days after the last one of each row of ``with_history``."""
    spark = rows.sparkSession
    ship_code()
    params = spark.sparkContext.broadcast(state.params)
    target_scale, target_mean = float(state.target_scale), float(state.target_mean)
    order: Sequence[str] = tuple(state.feature_order)
    means, scales, lookback = np.array(state.means), np.array(state.scales), state.lookback

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_task_cores()
        for batch in batches:
            count = batch.num_rows
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(count, lookback, len(order))
            known = batch.column("totals").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            row = np.repeat(np.arange(count), known)
            place = np.arange(len(row)) - np.repeat(np.cumsum(known), known) + LONGEST_MEAN
            totals = np.zeros((count, LONGEST_MEAN + days))
            totals[row, place] = batch.column("totals").flatten().to_numpy(zero_copy_only=False)
            last = batch.column("last_date").cast(pa.int32()).to_numpy().astype("datetime64[D]")
            for step in range(days):
                now = LONGEST_MEAN + step
                forecast = forward_blocks(params.value, x).astype(np.float64) * target_scale + target_mean
                record = next_record(totals[:, :now], known + step, forecast, last + step + 1)
                scaled = (np.stack([record[name] for name in order], 1) - means) / scales
                x = np.concatenate([x[:, 1:], scaled[:, None].astype(np.float32)], 1)
                totals[:, now] = forecast
            ahead = pa.FixedSizeListArray.from_arrays(pa.array(totals[:, LONGEST_MEAN:].ravel()), days)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], ahead.cast(pa.list_(pa.float64()))], names=["store_id", "last_date", "ahead"]
            )

    schema = T.StructType([rows.schema["store_id"], rows.schema["last_date"], T.StructField("ahead", T.ArrayType(T.DoubleType()))])
    windows = F.flatten(scaled_history("history", state)).alias("x")
    steps = rows.select("store_id", "last_date", "totals", windows).mapInArrow(run, schema)
    steps = steps.select("store_id", "last_date", F.posexplode("ahead").alias("i", "predicted_units"))
    return steps.select(
        "store_id", "last_date", F.date_add("last_date", F.col("i") + 1).alias("date"),
        (F.col("i") + 1).alias("step"), "predicted_units",
    )


def forecast_days(windows: DataFrame, state: ModelState, days: int = 7) -> DataFrame:
    """Forecast the next ``days`` days of every store with full history from
    its store-day windows."""
    latest = latest_rows(windows, max(LONGEST_MEAN, state.lookback))
    newest = F.row_number().over(Window.partitionBy("store_id").orderBy(F.desc("last_date")))
    rows = with_history(latest, state.lookback).withColumn("recency", newest).filter("recency = 1")
    return forecast_ahead(rows, state, days).drop("last_date")


def week_ahead_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next seven days of every store with full history, for ordering
    and staffing, by the deployed model."""
    return forecast_days(build_windows(read_raw_units(spark, tables_dir)), deployed_state(spark, tables_dir))


def forecasts_from_each_day(windows: DataFrame, state: ModelState, first: object, days: int = 7) -> DataFrame:
    """``forecast_ahead`` from every day since ``first``, as if the store had no
    sales after it."""
    store = Window.partitionBy("store_id").orderBy("date")
    reaches = F.coalesce(F.lead("date", max(LONGEST_MEAN, state.lookback) - 1).over(store) >= F.lit(first), F.lit(True))
    near = windows.withColumn("reaches", reaches).filter("reaches").drop("reaches")
    return forecast_ahead(with_history(near, state.lookback).filter(F.col("last_date") >= F.lit(first)), state, days)


def errors_by_step(forecasts: DataFrame, features: DataFrame) -> DataFrame:
    """Per store and step: the number of forecasts for days with sales, their
    errors, and that of the day a week of rows earlier."""
    actual = features.select("store_id", "date", F.col("total_units").alias("actual"), F.col("lag_7").alias("baseline"))
    error = F.col("predicted_units") - F.col("actual")
    return forecasts.join(actual, ["store_id", "date"]).groupBy("store_id", "step").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("actual") - F.col("baseline"))).alias("baseline_mae"),
    )


def week_ahead_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the deployed model's error grows from one to seven days ahead, per
    store, over the holdout period: how far ahead orders can rely on it."""
    windows = cut_lineage(build_windows(read_raw_units(spark, tables_dir)))
    features = drop_incomplete(windows)
    forecasts = forecasts_from_each_day(windows, deployed_state(spark, tables_dir), split_cutoff(features))
    return errors_by_step(forecasts, features)
