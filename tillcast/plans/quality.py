"""Data-quality audits of the raw units loads and of the store-day calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.operators.aggregation import daily_totals
from tillcast.operators.cleaning import clean_sales
from tillcast.operators.metrics import forecast_comparison
from tillcast.plans.forecasting import align_forecasts
from tillcast.sources.tables import read_raw_units, read_table


_AUDIT_SCHEMA = (
    "raw_rows bigint, exact_repeat_rows bigint, restated_keys bigint, late_rows bigint, "
    "unknown_sku_rows bigint, unknown_store_rows bigint"
)


def load_quality_audit(raw: DataFrame, skus: DataFrame, stores: DataFrame) -> DataFrame:
    """One row on how the raw table was loaded: exact repeats (rows beyond
    the first with equal store, SKU, date and load time), restated keys
    (store, SKU and date loaded at more than one time), rows loaded more
    than a day after their date, and rows naming an unknown SKU or store.

    Loads are grouped by (key, load time) and then by key, both with
    partial aggregation, and rows are counted per SKU and store before they
    meet the masters, so no key's rows are ever gathered in one place.
    """
    # Loaded on a UTC day after the day following its date, whatever the
    # session time zone: compare microseconds since the epoch.
    late = F.unix_micros("loaded_at") >= (F.unix_date("date") + 2) * F.lit(86_400_000_000)
    loads = raw.groupBy("store_id", "sku_id", "date", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(late.cast("int")).alias("late"),
    )
    keys = loads.groupBy("store_id", "sku_id", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum(F.col("late") * F.col("copies")).alias("late_rows"),
    )
    totals = keys.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("repeats"), F.lit(0)).cast("bigint").alias("exact_repeat_rows"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("restated_keys"),
        F.coalesce(F.sum("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )
    def unknown(key: str, known: DataFrame) -> DataFrame:
        rows = raw.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).join(known.select(key), key, "left_anti")
        return rows.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias(f"unknown_{key.removesuffix('_id')}_rows"))

    orphans, strays = unknown("sku_id", skus), unknown("store_id", stores)
    counts = {**totals.first().asDict(), **orphans.first().asDict(), **strays.first().asDict()}
    spark = raw.sparkSession
    return spark.createDataFrame([counts], _AUDIT_SCHEMA)


def store_gap_audit(clean: DataFrame) -> DataFrame:
    """Per store: first and last day with kept sales, days with sales,
    calendar days missing between them, and the longest run of missing
    days. Gaps make row-based lags reach further back than their nominal
    days. One window per store over its days, bounded by the calendar."""
    days = daily_totals(clean).select("store_id", "date")
    prev = F.lag("date").over(Window.partitionBy("store_id").orderBy("date"))
    gaps = days.withColumn("gap", F.datediff("date", prev) - 1)
    return gaps.groupBy("store_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("sale_days"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).cast("bigint").alias(
            "missing_days"
        ),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )


def load_quality_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_quality_audit(
        read_raw_units(spark, tables_dir),
        read_table(spark, tables_dir, "sku_master"),
        read_table(spark, tables_dir, "store_master"),
    )


def store_gap_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_gap_audit(clean_sales(read_raw_units(spark, tables_dir)))


def model_store_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: the deployed model's holdout errors and the naive 7-row
    forecast's MAE on the same rows."""
    return forecast_comparison(
        align_forecasts(spark, tables_dir), "actual", "forecast", "baseline", by=("store_id",)
    )


def promo_lift(totals: DataFrame) -> DataFrame:
    """Per store: days with and without a promotion and the mean ratio, over
    weekdays having both, of average units on promotion days to average
    units on other days of the same weekday. Two grouped aggregates, the
    second over at most seven rows per store."""
    by_day = totals.groupBy("store_id", F.dayofweek("date").alias("dow")).agg(
        F.avg(F.when(F.col("any_promo") == 1, F.col("total_units"))).alias("promo_avg"),
        F.avg(F.when(F.col("any_promo") == 0, F.col("total_units"))).alias("plain_avg"),
        F.count_if(F.col("any_promo") == 1).alias("promo_days"),
        F.count_if(F.col("any_promo") == 0).alias("plain_days"),
    )
    return by_day.groupBy("store_id").agg(
        F.sum("promo_days").cast("bigint").alias("promo_days"),
        F.sum("plain_days").cast("bigint").alias("plain_days"),
        F.avg(F.try_divide(F.col("promo_avg"), F.col("plain_avg"))).alias("promo_lift"),
    )


def promo_lift_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_lift(daily_totals(clean_sales(read_raw_units(spark, tables_dir))))
