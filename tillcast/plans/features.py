"""The store-day feature job and its variants.

``build_features`` is the whole flagship pipeline as one lazy plan: clean the
raw rows, total them per series and day, add calendar, lag and trailing-mean
columns and drop each series' first rows. The physical plan reads the raw
table once with only four columns, aggregates partially before the first
shuffle, shuffles the (much smaller) daily totals once more by series, sorts
and runs a single window operator.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.aggregation import daily_totals
from tillcast.operators.cleaning import audit_columns, clean_sales, cleaning_audit, finish_audit
from tillcast.operators.windows import drop_incomplete, window_features
from tillcast.schemas import FEATURES_SCHEMA
from tillcast.session import cut_lineage, fresh_dir
from tillcast.sources.csv_files import read_csv_inferred, read_csv_typed, write_csv
from tillcast.sources.tables import read_raw_units, read_table

log = logging.getLogger(__name__)


def build_features(
    raw: DataFrame,
    keys: Sequence[str] = ("store_id",),
    ordered: bool = False,
) -> DataFrame:
    """Raw unit sales to feature rows, one per series and date, no nulls.

    With ``ordered``, the daily totals are range-partitioned on the series key
    before the window. The window reuses that partitioning and its sort, so
    the output comes out globally ordered by key and date without a further
    shuffle, ready for an ordered write.
    """
    keys = list(keys)
    totals = daily_totals(clean_sales(raw), keys)
    if ordered:
        totals = totals.repartitionByRange(*keys)
    return drop_incomplete(window_features(totals, keys))


def build_windows(raw: DataFrame, keys: Sequence[str] = ("store_id",)) -> DataFrame:
    """Like ``build_features`` but keeps every store-day, nulls included."""
    return window_features(daily_totals(clean_sales(raw), list(keys)), list(keys))


def write_features(features: DataFrame, path: str) -> None:
    """Write feature rows ordered by series and date, replacing earlier output."""
    features.sortWithinPartitions("store_id", "date").write.mode("overwrite").parquet(path)


def run_feature_job(
    spark: SparkSession, raw: DataFrame, out_path: str, audit_path: str | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Build and write the features table; count raw, kept and dropped rows
    in the same scan with ``observe`` instead of extra passes. The counts
    are logged and, with ``audit_path``, written there as a one-row table."""
    audit = Observation("cleaning_audit")
    observed = raw.observe(audit, *audit_columns())
    write_features(build_features(observed, ordered=True), out_path)
    counts = {k: int(v) for k, v in audit.get.items()}
    counts["dropped_rows"] = counts["raw_rows"] - counts["kept_rows"]
    log.info("feature job %s: %s", out_path, counts)
    if audit_path is not None:
        row = {k: counts[k] for k in ("raw_rows", "kept_rows", "null_rows", "nan_rows",
                                      "negative_rows")}
        finish_audit(spark.createDataFrame([row])).coalesce(1).write.mode("overwrite").parquet(
            audit_path
        )
    return spark.read.schema(FEATURES_SCHEMA).parquet(out_path), counts


# Jobs over a folder of tables, each returning its result as a DataFrame.


def store_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: write store-day features for every store and return them."""
    run = fresh_dir(spark, "store_day_features")
    features, _ = run_feature_job(
        spark, read_raw_units(spark, tables_dir), f"{run}/features", f"{run}/cleaning_audit"
    )
    return features


def store_day_features_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship features as a lazy plan, without writing them."""
    return build_features(read_raw_units(spark, tables_dir))


def materialized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship features checkpointed once, for jobs that read them more
    than once (the split's cutoff is an aggregate over the same rows it
    labels). The raw table is then scanned once; later reads touch only the
    much smaller feature rows."""
    return cut_lineage(store_day_features_plan(spark, tables_dir))


def store_sku_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features per store and SKU: one series per product listing."""
    return build_features(read_raw_units(spark, tables_dir), keys=("store_id", "sku_id"))


def store_day_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-day features keeping each store's first rows, nulls included."""
    return build_windows(read_raw_units(spark, tables_dir))


def clean_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sales(read_raw_units(spark, tables_dir))


def cleaning_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning_audit(read_raw_units(spark, tables_dir))


def daily_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_totals(clean_sales(read_raw_units(spark, tables_dir)))


def feature_summary(features: DataFrame, key: str = "store_id") -> DataFrame:
    """Exact count of series and of feature rows, in one aggregate."""
    return features.agg(
        F.count_distinct(key).cast("bigint").alias("n_stores"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def feature_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_summary(store_day_features_plan(spark, tables_dir))


def raw_units_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw units as CSV and read them back with inferred types."""
    path = fresh_dir(spark, "raw_units_csv")
    write_csv(read_raw_units(spark, tables_dir), path)
    return read_csv_inferred(spark, path)


def features_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flagship features as CSV ordered by store and date, and read
    them back with the declared feature schema."""
    path = fresh_dir(spark, "features_csv")
    features = build_features(read_raw_units(spark, tables_dir), ordered=True)
    write_csv(features.sortWithinPartitions("store_id", "date"), path)
    return read_csv_typed(spark, path, FEATURES_SCHEMA)


def region_features(raw: DataFrame, stores: DataFrame, region: str) -> DataFrame:
    """The flagship features of the stores of one region, ignoring case and
    outer spaces in its name. Raw rows of other stores are left out before
    anything is totalled."""
    chosen = stores.filter(F.lower(F.trim("region")) == region.strip().lower()).select("store_id")
    return build_features(raw.join(chosen, "store_id", "left_semi"))


def region_store_features(spark: SparkSession, tables_dir: str, region: str = "North") -> DataFrame:
    """Features for a regional planner, by default of the region North."""
    return region_features(read_raw_units(spark, tables_dir), read_table(spark, tables_dir, "store_master"), region)
