"""Jobs that use the deployed forecasting model.

The deployed model is the ``model_weights`` and ``feature_scalers`` tables.
Every job scales features in the JVM, sends flattened float32 windows to
the network in Arrow batches and unscales forecasts in the JVM again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.model.scoring import score_windows
from tillcast.model.state import (
    ModelState,
    loaded_tensors,
    load_state,
    save_state,
    state_from_tables,
)
from tillcast.operators.metrics import forecast_comparison
from tillcast.operators.requests import build_requests, latest_rows, request_bodies
from tillcast.operators.scaling import standardize
from tillcast.operators.sequences import near_holdout, with_history
from tillcast.operators.split import chronological_split
from tillcast.plans.features import materialized_features, store_day_features_plan
from tillcast.session import cut_lineage, fresh_dir
from tillcast.sources.tables import read_table


def deployed_state(spark: SparkSession, tables_dir: str) -> ModelState:
    return state_from_tables(
        read_table(spark, tables_dir, "model_weights"),
        read_table(spark, tables_dir, "feature_scalers"),
    )


def holdout_windows(features: DataFrame, state: ModelState) -> DataFrame:
    """Test rows with a full window of the same store's preceding rows,
    scaled with the model's scaler. Each window stays on its own feature
    row, so actual units and the naive forecast travel with it."""
    split = chronological_split(features).withColumn("actual", F.col("total_units")).withColumn(
        "baseline", F.col("lag_7")
    )
    scaled = standardize(
        split,
        state.scaler_frame(features.sparkSession),
        state.feature_order,
        keep=("store_id", "date", "split", "actual", "baseline"),
    )
    windows = with_history(near_holdout(scaled, state.lookback), state.lookback, state.feature_order)
    return windows.filter((F.col("split") == "test") & F.col("x").isNotNull())


def aligned_forecasts(features: DataFrame, state: ModelState) -> DataFrame:
    windows = holdout_windows(features, state)
    scored = score_windows(windows, state, keep=("store_id", "date", "actual", "baseline"))
    return scored.select(
        "store_id", "date", "actual", F.col("predicted_units").alias("forecast"), "baseline"
    )


def score_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployed model's forecast for every holdout window."""
    state = deployed_state(spark, tables_dir)
    windows = holdout_windows(materialized_features(spark, tables_dir), state)
    return score_windows(windows, state, keep=("store_id", "date"))


def align_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout forecasts beside actual units and the naive 7-row forecast."""
    state = deployed_state(spark, tables_dir)
    return aligned_forecasts(materialized_features(spark, tables_dir), state)


def fixed_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployed model against the naive forecast on identical holdout rows."""
    return forecast_comparison(align_forecasts(spark, tables_dir), "actual", "forecast", "baseline")


def model_state_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the deployed model as model state, load it back and return the
    loaded tensors."""
    path = fresh_dir(spark, "model_state")
    save_state(spark, deployed_state(spark, tables_dir), path)
    load_state(spark, path)
    return loaded_tensors(spark, path)


def latest_rows_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_rows(store_day_features_plan(spark, tables_dir))


def build_requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_requests(store_day_features_plan(spark, tables_dir))


def short_stores_path(path: str) -> str:
    return f"{path.rstrip('/')}_short_stores"


def write_request_payloads(requests: DataFrame, path: str) -> DataFrame:
    """Write one forecast request per line to ``path`` for every store with
    full history: a JSON object whose ``history`` lists the records, with the
    store and first and last dates as extra keys, which request parsing
    ignores. Stores left out for short history go, with their number of
    feature rows, to the table ``<path>_short_stores``. Returns the written
    requests, read back, with their ``{"history": [...]}`` body."""
    spark = requests.sparkSession
    requests = cut_lineage(requests)
    short = requests.filter(F.col("short")).select("store_id", "n_records")
    documents = requests.filter(~F.col("short")).select(
        "store_id", "first_date", "last_date", "history"
    )
    documents.write.mode("overwrite").json(path)
    short.write.mode("overwrite").parquet(short_stores_path(path))
    written = spark.read.schema(documents.schema).json(path)
    return request_bodies(written.withColumn("short", F.lit(False)))


def request_payload_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_request_payloads(
        build_requests_table(spark, tables_dir), fresh_dir(spark, "request_payloads")
    )


def next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day forecast per store from its latest feature rows; stores with
    short history keep a row with a null forecast."""
    state = deployed_state(spark, tables_dir)
    requests = build_requests(store_day_features_plan(spark, tables_dir), state.lookback)
    return forecast_requests(requests, state)


def scaled_history(history: str, state: ModelState):
    """A history array of records as lookback x features scaled float32s."""
    def step(r):
        return F.array(
            *[
                ((r[f].cast("double") - F.lit(float(state.means[i]))) / F.lit(float(state.scales[i])))
                .cast("float")
                for i, f in enumerate(state.feature_order)
            ]
        )

    return F.transform(F.col(history), step)


def forecast_requests(requests: DataFrame, state: ModelState) -> DataFrame:
    """One forecast per request; a short request carries no window, so it
    keeps its row with a null forecast."""
    base = requests.select(
        "store_id",
        "last_date",
        F.date_add("last_date", 1).alias("forecast_date"),
        "short",
        F.when(~F.col("short"), scaled_history("history", state)).alias("x"),
    )
    return score_windows(base, state, keep=("store_id", "last_date", "forecast_date", "short"))
