"""Jobs over store CSV uploads: scans, validated ingest and the merge of
restated sales into one current row per store, SKU and day."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.panel import append_frames
from tillcast.schemas import RAW_UNITS_SCHEMA
from tillcast.session import cut_lineage, fresh_dir, path_exists
from tillcast.sources.feed import checked_lines, scan_inferred, scan_typed, valid_rows
from tillcast.sources.tables import read_raw_units, read_table

log = logging.getLogger(__name__)

LOADED_LINES = (
    "feed_file string, line_no bigint, line string, uploaded_at timestamp, date date, store_id bigint, "
    "sku_id bigint, units_sold double, promo_flag int, reason string, load string, status string"
)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def finished_loads(spark: SparkSession, table_path: str) -> DataFrame:
    """``(load, batch)`` of every load that was written completely."""
    path = f"{table_path}/finished"
    schema = "load string, batch bigint"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def write_load(checked: DataFrame, table_path: str, batch: int | None = None) -> int:
    """Append one load of checked lines to the upload table at ``table_path``.

    ``lines`` gets every line, valid or quarantined with its reason, and
    ``units`` the valid ones as raw units, loaded at their file's upload time.
    Both go to a folder of this load, which counts once its one-row mark is in
    ``finished``: what an interrupted load left behind is never read. Returns
    the number of lines.
    """
    spark = checked.sparkSession
    load = f"load-{uuid.uuid4().hex}"
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    checked.withColumn("status", status).write.partitionBy("status").parquet(f"{table_path}/lines/load={load}")
    written = spark.read.schema(LOADED_LINES).parquet(f"{table_path}/lines/load={load}")
    n = written.count()
    if n:
        valid = written.filter(F.col("status") == "valid").withColumn("loaded_at", F.col("uploaded_at"))
        valid.select(*RAW_UNITS_SCHEMA.names).write.parquet(f"{table_path}/units/load={load}")
        mark = spark.range(1).select(F.lit(load).alias("load"), F.lit(batch).cast("bigint").alias("batch"))
        mark.write.mode("append").parquet(f"{table_path}/finished")
    log.info("loaded %d data lines into %s", n, table_path)
    return n


def loaded_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Every line of the finished loads."""
    path = f"{table_path}/lines"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOADED_LINES)
    return spark.read.schema(LOADED_LINES).parquet(path).join(finished_loads(spark, table_path), "load", "left_semi")


def ingest_feed(lines: DataFrame, table_path: str) -> int:
    """Load the lines of files that the upload table doesn't hold yet. Returns
    the number of data lines written."""
    known = loaded_lines(lines.sparkSession, table_path).select("feed_file").distinct()
    return write_load(checked_lines(lines.join(known, "feed_file", "left_anti")), table_path)


def ingested_rows(spark: SparkSession, table_path: str) -> DataFrame:
    return valid_rows(loaded_lines(spark, table_path).filter(F.col("status") == "valid"))


def quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    return loaded_lines(spark, table_path).filter(F.col("status") == "quarantined").select(
        "feed_file", "line_no", "line", "reason"
    )


def raw_units_with_uploads(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """The raw units table together with the raw units of finished loads."""
    raw = read_raw_units(spark, tables_dir)
    path = f"{table_path}/units"
    if not path_exists(spark, path):
        return raw
    loaded = spark.read.schema(T.StructType(RAW_UNITS_SCHEMA.fields + [T.StructField("load", T.StringType())])).parquet(path)
    return append_frames(raw, loaded.join(finished_loads(spark, table_path), "load", "left_semi").select(*raw.columns))


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_typed(read_table(spark, tables_dir, "sales_feed_lines"))


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_inferred(read_table(spark, tables_dir, "sales_feed_lines"))


def sales_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every uploaded file once and return the valid rows."""
    path = fresh_dir(spark, "uploads")
    ingest_feed(read_table(spark, tables_dir, "sales_feed_lines"), path)
    return ingested_rows(spark, path)


KEY = ("store_id", "sku_id", "date")
#: Stands for a missing load time, before every other.
NO_TIME = -(1 << 61)


def latest_sales(candidates: DataFrame) -> DataFrame:
    """One current row per store, SKU and day: the latest load wins, then an
    upload over a table row, then the greater file name and line.

    Uploads, a small share of all rows, are first reduced to one per key. What
    is left is ranked by a number alone, so the large aggregate hashes rows
    instead of sorting them, and combines repeated keys before the shuffle.
    """
    payload = F.struct("units_sold", "promo_flag", "loaded_at", "feed_file", "line_no")
    uploads = (
        candidates.filter(F.col("source") == "feed").groupBy(*KEY)
        .agg(F.max_by(payload, F.struct("loaded_at", "feed_file", "line_no")).alias("w")).select(*KEY, "w.*")
    )
    plain = (*KEY, "units_sold", "promo_flag", "loaded_at")
    rows = candidates.filter(F.col("source") != "feed").select(*plain, F.lit(0).alias("upload")).unionByName(
        uploads.select(*plain, F.lit(1).alias("upload"))
    )
    rank = F.coalesce(F.unix_micros("loaded_at"), F.lit(NO_TIME)) * 2 + F.col("upload")
    best = rows.withColumn("rank", rank).groupBy(*KEY).agg(
        F.max_by("units_sold", "rank").alias("units_sold"),
        F.max_by("promo_flag", "rank").alias("promo_flag"),
        F.max("rank").alias("rank"),
    )
    micros = F.shiftright("rank", 1)
    best = best.select(
        *KEY, "units_sold", "promo_flag",
        F.when(micros != NO_TIME, F.timestamp_micros(micros)).alias("loaded_at"),
        F.when(F.col("rank") % 2 == 0, "units").otherwise("feed").alias("source"),
    )
    origin = uploads.select(*KEY, F.lit("feed").alias("source"), "feed_file", "line_no")
    return best.join(origin, [*KEY, "source"], "left").select(
        "date", "store_id", "sku_id", "units_sold", "promo_flag", "loaded_at", "source", "feed_file", "line_no"
    )


def sales_candidates(units: DataFrame, checked: DataFrame) -> DataFrame:
    table_rows = units.select(
        "date", "store_id", "sku_id", "units_sold", "promo_flag", "loaded_at",
        F.lit("units").alias("source"),
        F.lit(None).cast("string").alias("feed_file"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    feed_rows = valid_rows(checked).select(
        "date", "store_id", "sku_id", "units_sold", "promo_flag",
        F.col("uploaded_at").alias("loaded_at"),
        F.lit("feed").alias("source"),
        "feed_file",
        "line_no",
    )
    return append_frames(table_rows, feed_rows)


def upsert_current_sales(candidates: DataFrame, table_path: str) -> None:
    """Merge candidates into the current-sales table, partitioned by month.

    Only months that have candidates are read and rewritten (dynamic
    partition overwrite); restatements and uploads cover recent weeks, so a
    merge touches a few months, and the list of months is bounded by the
    calendar. The merged rows are checkpointed before the partitions they
    were read from are replaced. Merging the same candidates again changes
    nothing. Rows are dealt to tasks by ranges of month and of a hash of store
    and SKU, so a month gets tasks and files by its number of rows.
    """
    spark = candidates.sparkSession
    candidates = candidates.withColumn("sale_month", F.trunc("date", "month"))
    existing = read_if_exists(spark, table_path)
    if existing is not None:
        months = [r["sale_month"] for r in candidates.select("sale_month").distinct().collect()]
        current = existing.filter(F.col("sale_month").isin(months)).select(
            *[F.col(c).cast(candidates.schema[c].dataType).alias(c) for c in candidates.columns]
        )
        candidates = candidates.unionByName(current)
    merged = latest_sales(candidates).withColumn("sale_month", F.trunc("date", "month"))
    if existing is not None:
        merged = cut_lineage(merged)
    (
        merged.repartitionByRange("sale_month", F.xxhash64("store_id", "sku_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_month")
        .parquet(table_path)
    )


def current_sales(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        "date", "store_id", "sku_id", "units_sold", "promo_flag", "loaded_at", "source"
    )


def sales_restatement_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the raw units and valid uploads into a current-sales table."""
    path = fresh_dir(spark, "current_sales")
    candidates = sales_candidates(
        read_raw_units(spark, tables_dir),
        checked_lines(read_table(spark, tables_dir, "sales_feed_lines")),
    )
    upsert_current_sales(candidates, path)
    return current_sales(spark, path)
