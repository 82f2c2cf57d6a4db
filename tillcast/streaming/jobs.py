"""Structured Streaming versions of the feature, audit, scoring and ingest jobs.

Each job reads a folder that receives new files, keeps its progress in a
checkpoint folder and writes a table, so a stopped job restarts where it
left off without losing or repeating input:

- store-day totals: a stateful aggregate (no watermark, so no row is ever
  dropped for being late) gives the new totals of the store-days that a batch
  touches;
- store-day features: each store's days are kept as state. A batch changes some
  of them and gives only the rows whose lags or means reach a changed day;
- cleaning audit: one running global aggregate, rewritten each batch;
- request scoring: stateless; responses are appended by the exactly-once
  file sink;
- upload ingest: every arriving CSV file is split into lines, validated and
  added to the upload table, one load for each micro-batch.

Totals and features go to a table of changes, where the newest row of a store
and day counts. A batch that a restart repeats replaces its own changes.

``run_until_caught_up`` drives a job with an ``availableNow`` trigger: it
processes everything present, in as many micro-batches as the source's
per-batch limit gives, and stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillcast.functions.calendar import day_of_week, month_of_year
from tillcast.model.state import ModelState
from tillcast.operators.cleaning import audit_columns, clean_sales, finish_audit
from tillcast.operators.windows import drop_incomplete
from tillcast.plans.serving import score_requests
from tillcast.plans.uploads import finished_loads, write_load
from tillcast.schemas import FEATURE_COLUMNS, FEATURES_SCHEMA, RAW_UNITS_SCHEMA
from tillcast.session import path_exists, ship_code
from tillcast.sources.feed import checked_lines

CHANGES_SCHEMA = T.StructType([*FEATURES_SCHEMA.fields, T.StructField("batch", T.LongType())])
#: Batches after which a table of changes starts anew with all its rows.
PERIOD = 100
#: A day of a store's state; dates count days from 1970.
DAY = np.dtype([("date", "<i4"), ("units", "<f8"), ("promo", "<i4")])
#: Days that the longest mean looks back.
LONGEST_LOOK = 28
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("predicted_units_next_day", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process all input present now, in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def raw_units_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw unit files arriving in ``folder``, oldest first."""
    return (
        spark.readStream.schema(RAW_UNITS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def request_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def upload_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """CSV uploads landing as ``uploaded=<epoch microseconds>/feed_file=<name>/<any file>``
    in ``folder``, one row per text line: ``feed_file, line_no, line, uploaded_at``."""
    files = (
        spark.readStream.format("text").schema("value string")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
        .select("value", F.col("_metadata.file_path").alias("path"))
    )
    name = F.regexp_extract("path", "/feed_file=(.*)/[^/]*$", 1)
    for _ in range(2):  # escaped once as a folder's value and once as a path
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    # A final newline ends the last line; it does not start another one.
    text = F.regexp_replace(F.col("value"), "\n\\z", "")
    return files.select(
        name.alias("feed_file"),
        F.timestamp_micros(F.regexp_extract("path", "/uploaded=([0-9]+)/feed_file=", 1).cast("bigint")).alias("uploaded_at"),
        F.posexplode(F.split(text, "\n")).alias("pos", "line"),
    ).select(
        "feed_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line", "uploaded_at"
    )


def newest_rows(spark: SparkSession, table_path: str, period: int) -> DataFrame:
    """The newest row of every store and day in one period's changes."""
    path = f"{table_path}/period={period}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], FEATURES_SCHEMA)
    changes = spark.read.schema(CHANGES_SCHEMA).option("basePath", path).parquet(path)
    row = F.struct(*FEATURE_COLUMNS)
    return changes.groupBy("store_id", "date").agg(F.max_by(row, "batch").alias("row")).select("row.*")


def read_store_days(spark: SparkSession, table_path: str) -> DataFrame:
    """All store-days of a table that ``stream_store_days`` keeps."""
    period = 0
    while path_exists(spark, f"{table_path}/period={period + 1}/batch={(period + 1) * PERIOD}/_SUCCESS"):
        period += 1
    return newest_rows(spark, table_path, period)


def store_day_totals(raw: DataFrame) -> DataFrame:
    """Running totals per store and day over a raw units stream."""
    return clean_sales(raw).groupBy("store_id", "date").agg(
        F.sum("units_sold").cast("double").alias("total_units"),
        F.max("promo_flag").cast("int").alias("any_promo"),
    )


def batch_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the store-days in each batch of rows, so that a store with many
    rows sends few of them to the task that keeps its state."""
    for batch in batches:
        totals = pa.Table.from_batches([batch]).group_by(["store_id", "date"]).aggregate([("units", "sum"), ("promo", "max")])
        yield from totals.rename_columns(["store_id", "date", "units", "promo"]).to_batches()


def merged_days(held: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The days of ``held`` and ``new`` together, by date, and where those of
    ``new`` are. A date may occur more than once in ``new``."""
    every = np.concatenate([held, new])
    dates, place = np.unique(every["date"], return_inverse=True)
    days = np.zeros(len(dates), DAY)
    days["date"] = dates
    np.add.at(days["units"], place, every["units"])
    np.maximum.at(days["promo"], place, every["promo"])
    return days, np.unique(place[len(held) :])


def reached_rows(days: np.ndarray, changed: np.ndarray) -> pd.DataFrame:
    """Features of the changed days and of the later ones that look back on them."""
    reached = np.unique((changed[:, None] + np.arange(LONGEST_LOOK + 1)).ravel())
    reached = reached[reached < len(days)]
    units = np.r_[np.zeros(LONGEST_LOOK), days["units"]]  # day i is at i + LONGEST_LOOK

    def lag(n: int) -> np.ndarray:
        return np.where(reached >= n, units[reached + LONGEST_LOOK - n], np.nan)

    def mean(n: int) -> np.ndarray:
        total = sum(units[reached + LONGEST_LOOK - back] for back in range(n, 0, -1))
        return np.where(reached > 0, total / np.clip(reached, 1, n), np.nan)

    return pd.DataFrame(
        {
            "date": days["date"][reached].astype("datetime64[D]").astype(object),
            "total_units": days["units"][reached],
            "any_promo": days["promo"][reached],
            "lag_1": lag(1),
            "lag_7": lag(7),
            "roll_mean_7": mean(7),
            "roll_mean_28": mean(LONGEST_LOOK),
        }
    )


def changed_features(raw: DataFrame) -> DataFrame:
    """Store-days of a raw units stream whose features a batch changes."""

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        part = pd.concat(list(parts))
        new = np.zeros(len(part), DAY)
        new["date"] = part["date"].to_numpy("datetime64[D]").astype(np.int32)
        new["units"], new["promo"] = part["units"], part["promo"]
        held = np.frombuffer(state.get[0], DAY) if state.exists else np.zeros(0, DAY)
        days, changed = merged_days(held, new)
        state.update((days.tobytes(),))
        rows = reached_rows(days, changed)
        rows.insert(0, "store_id", key[0])
        yield rows

    ship_code()
    kept = clean_sales(raw).select(
        "store_id", "date", F.col("units_sold").alias("units"), F.col("promo_flag").alias("promo")
    )
    values = "total_units double, any_promo int, lag_1 double, lag_7 double, roll_mean_7 double, roll_mean_28 double"
    changed = (
        kept.mapInArrow(batch_totals, "store_id long, date date, units double, promo int")
        .groupBy("store_id")
        .applyInPandasWithState(
            update, f"store_id long, date date, {values}", "days binary", "update", GroupStateTimeout.NoTimeout
        )
    )
    looks = [F.when(~F.isnan(name), F.col(name)).alias(name) for name in FEATURE_COLUMNS[6:]]
    return changed.select(
        "store_id", "date", "total_units", "any_promo",
        day_of_week(F.col("date")).alias("dow"), month_of_year(F.col("date")).alias("month"), *looks,
    )


def stream_store_days(
    raw: DataFrame, table_path: str, checkpoint: str, with_features: bool = False
) -> None:
    """Keep the totals, and on request the features, of all store-days current
    in ``table_path`` from a raw units stream, until the input present now is
    consumed.

    Every ``PERIOD`` batches the table starts anew with all its rows, so that
    readers never need more than one period's changes. Earlier periods stay
    until whoever runs the job removes them.
    """

    def apply(changed: DataFrame, batch_id: int) -> None:
        period, place = divmod(batch_id, PERIOD)
        rows = changed
        if period and not place:
            changed.persist()
            held = newest_rows(changed.sparkSession, table_path, period - 1)
            rows = held.join(changed, ["store_id", "date"], "left_anti").unionByName(changed, allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{table_path}/period={period}/batch={batch_id}")
        changed.unpersist()

    changed = changed_features(raw) if with_features else store_day_totals(raw)
    writer = (
        changed.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
    )
    run_until_caught_up(writer)


def read_stream_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return read_store_days(spark, table_path).select("store_id", "date", "total_units", "any_promo")


def read_stream_features(spark: SparkSession, table_path: str) -> DataFrame:
    return drop_incomplete(read_store_days(spark, table_path)).select(*FEATURE_COLUMNS)


def stream_cleaning_audit(raw: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep a one-row cleaning audit of a raw units stream in ``table_path``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        finish_audit(batch).coalesce(1).write.mode("overwrite").parquet(table_path)

    writer = (
        raw.agg(*audit_columns()).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
    )
    run_until_caught_up(writer)


def stream_request_scoring(
    requests: DataFrame, state: ModelState, table_path: str, checkpoint: str
) -> None:
    """Append one response per arriving request to ``table_path``."""
    ship_code()
    writer = (
        score_requests(requests, state).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    run_until_caught_up(writer)


def stream_upload_ingest(uploads: DataFrame, table_path: str, checkpoint: str) -> None:
    """Validate every arriving upload's lines and add them to the upload table
    at ``table_path``, each micro-batch as one load. A batch that a restart
    repeats is left out if its load was finished."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if finished_loads(batch.sparkSession, table_path).filter(F.col("batch") == batch_id).isEmpty():
            write_load(checked_lines(batch), table_path, batch_id)

    run_until_caught_up(uploads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))
