"""Watching the served model: which store a forecast request was for, and how
its answer compares with the units then sold.

Requests do not name their store, so their history is looked up among the
store-day features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.model.scoring import score_windows
from tillcast.model.state import ModelState
from tillcast.operators.validation import request_error
from tillcast.plans.features import store_day_features_plan
from tillcast.plans.forecasting import deployed_state, scaled_history
from tillcast.schemas import LOOKBACK
from tillcast.session import cut_lineage, spread
from tillcast.sources.requests import parse_requests
from tillcast.sources.tables import read_table

#: Fields that clients send unchanged; they may round the trailing means.
EXACT = ("total_units", "any_promo", "dow", "month", "lag_1", "lag_7")
MEANS = ("roll_mean_7", "roll_mean_28")
ROUNDING = 0.01


def asked_histories(requests: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """``request_id, received_at, asked, history`` of every request; ``asked``
    identifies equal histories. Both are null for an invalid request. Bodies
    are parsed once and the result checkpointed, as it is read twice."""
    parsed = parse_requests(requests)
    valid = request_error(F.col("history"), F.col("n_records"), lookback).isNull()
    histories = parsed.select("request_id", "received_at", F.when(valid, F.col("history")).alias("history"))
    return cut_lineage(histories.withColumn("asked", F.when(F.col("history").isNotNull(), F.xxhash64("history"))))


def stores_of_histories(asked: DataFrame, features: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Per distinct history with a match: ``asked, copies, history``, the
    matched ``store_id`` and ``last_date``, and the store's next total and its
    lag. The latest date wins, then the smallest store.

    The exact fields of ``lookback`` records are joined as one hash, then the
    means are compared, so no history meets more than its likely matches.
    """
    histories = asked.filter(F.col("asked").isNotNull()).groupBy("asked").agg(
        F.first("history").alias("history"), F.count(F.lit(1)).alias("copies")
    ).withColumn("series", F.xxhash64(F.transform("history", lambda r: F.xxhash64(*[r[f] for f in EXACT]))))
    by_date = Window.partitionBy("store_id").orderBy("date")
    recent = by_date.rowsBetween(1 - lookback, 0)
    ends = features.select(
        "store_id", F.col("date").alias("last_date"),
        F.collect_list(F.xxhash64(*EXACT)).over(recent).alias("rows"),
        F.collect_list(F.struct(*MEANS)).over(recent).alias("means"),
        F.lead("total_units").over(by_date).alias("actual"),
        F.lead("lag_7").over(by_date).alias("baseline"),
    ).filter(F.size("rows") == lookback).withColumn("series", F.xxhash64("rows")).drop("rows")
    close = F.forall(
        F.zip_with("history", "means", lambda r, m: F.greatest(*[F.abs(r[f] - m[f]) for f in MEANS]) <= ROUNDING),
        lambda same: same,
    )
    found = histories.join(ends, "series").filter(close)
    best = Window.partitionBy("asked").orderBy(F.desc("last_date"), "store_id")
    return found.withColumn("place", F.row_number().over(best)).filter("place = 1").select(
        "asked", "copies", "history", "store_id", "last_date", "actual", "baseline"
    )


def match_requests(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Every request row with the store and last date of its history, or nulls."""
    asked = asked_histories(requests)
    stores = stores_of_histories(asked, features).select("asked", "store_id", "last_date")
    return asked.join(stores, "asked", "left").select("request_id", "received_at", "store_id", "last_date")


def served_accuracy(requests: DataFrame, features: DataFrame, state: ModelState) -> DataFrame:
    """Per store with matched requests: how many have their target's sales
    (``n``) or still wait for them (``pending``), and over the former the
    model's mean absolute error and bias and the error of the 7-row lag.
    Retries count; equal histories are scored once."""
    matched = stores_of_histories(asked_histories(requests, state.lookback), features, state.lookback)
    scored = score_windows(
        matched.withColumn("x", scaled_history("history", state)), state,
        keep=("store_id", "copies", "actual", "baseline"),
    )
    sold = F.col("actual").isNotNull()
    error = F.col("predicted_units") - F.col("actual")

    def total(value):
        return F.sum(F.when(sold, value * F.col("copies")))

    sums = scored.groupBy("store_id").agg(
        F.coalesce(total(F.lit(1)), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum(F.when(~sold, F.col("copies"))), F.lit(0)).cast("bigint").alias("pending"),
        total(F.abs(error)).alias("mae"), total(error).alias("bias"),
        total(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"),
    )
    return sums.select("store_id", "n", "pending", *[
        F.try_divide(F.col(c), F.col("n")).alias(c) for c in ("mae", "bias", "baseline_mae")
    ])


def read_store_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "store_requests"))


def request_store_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_requests(read_store_requests(spark, tables_dir), store_day_features_plan(spark, tables_dir))


def served_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_accuracy(
        read_store_requests(spark, tables_dir), store_day_features_plan(spark, tables_dir), deployed_state(spark, tables_dir)
    )
