"""Batch scoring of raw forecast requests with the deployed model.

Requests are parsed and validated in the JVM. Only valid requests carry a
window to the network, which runs in Arrow batches; every input row gets
one response, retries and duplicate deliveries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.model.scoring import network_output, unscaled
from tillcast.model.state import ModelState
from tillcast.operators.validation import request_error, validate_requests
from tillcast.plans.forecasting import deployed_state, scaled_history
from tillcast.session import fresh_dir, spread
from tillcast.sources.requests import parse_requests
from tillcast.sources.tables import read_table

RESPONSE_COLUMNS = ("request_id", "received_at", "predicted_units_next_day", "error")


def score_requests(requests: DataFrame, state: ModelState) -> DataFrame:
    """Responses for raw requests ``request_id, received_at, body``.

    Each request is parsed once; a valid one carries its scaled window to the
    network, an invalid one a null window and its error. The network skips
    null windows itself, so valid and invalid rows flow through one plan
    and one bad request cannot affect another.
    """
    parsed = parse_requests(requests).withColumn(
        "error", request_error(F.col("history"), F.col("n_records"), state.lookback)
    )
    windows = parsed.select(
        "request_id",
        "received_at",
        "error",
        F.when(F.col("error").isNull(), scaled_history("history", state)).alias("x"),
    )
    scored = network_output(windows, state, keep=("request_id", "received_at", "error"))
    return scored.select(
        "request_id",
        "received_at",
        unscaled(F.col("output"), state).alias("predicted_units_next_day"),
        "error",
    )


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw request table, spread over the cluster for parsing."""
    return spread(read_table(spark, tables_dir, "forecast_requests"))


def request_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_requests(read_requests(spark, tables_dir))


def validate_request_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_requests(request_json_scan(spark, tables_dir))


def request_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request table with the deployed model (loaded once), write
    the responses, invalid requests included, and return them."""
    state = deployed_state(spark, tables_dir)
    responses = score_requests(read_requests(spark, tables_dir), state)
    path = fresh_dir(spark, "request_responses")
    responses.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
