"""Keeping the store-day features current without full rebuilds.

A feature store keeps one row per store and day: the total units, whether any
were promoted, and the features computed from them, null where a store's first
days lack history. Stores are dealt to a fixed number of buckets by a hash.

A refresh adds a numbered batch of raw rows to the totals, whatever their load
times, and writes the buckets of the stores it touches to new files, so a late
row changes its own day and every later row whose lags or means reach it. Then
one small file is added to the ``manifest`` table, which names the folder of
every bucket that changed. That file is the switch to the new version: totals
and features change together, a refresh that breaks off before it changes
nothing, and earlier versions stay readable. A batch that is already in the
store, or older than its newest one, is left out. One job at a time may refresh
a store.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.aggregation import daily_totals
from tillcast.operators.cleaning import clean_sales
from tillcast.operators.windows import drop_incomplete, window_features
from tillcast.schemas import FEATURE_COLUMNS, FEATURES_SCHEMA
from tillcast.session import cut_lineage, fresh_dir, path_exists
from tillcast.sources.tables import read_raw_units

log = logging.getLogger(__name__)

MANIFEST = "bucket int, folder string, version long"
CHANGES_SCHEMA = T.StructType(
    [T.StructField("version", T.IntegerType()), *FEATURES_SCHEMA.fields[:2], T.StructField("change", T.StringType()),
     *FEATURES_SCHEMA.fields[2:]]
)
#: Bucket of the manifest's row for a version itself, which may change no other.
WHOLE = -1
#: Relative difference up to which two doubles are the same value, rounded differently.
ROUNDING = 1e-9


class FeatureStore:
    """Versions of store-day totals and features in the folder ``path``.

    ``buckets`` must stay the same for a store's lifetime; each one is written
    by one task, so there should be at least as many as cores.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets

    def manifest(self, version: int | None = None) -> dict[int, tuple[int, str]]:
        """The version and folder of each bucket's files, in the newest version
        or an earlier one."""
        if not path_exists(self.spark, f"{self.path}/manifest"):
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest")
        if version is not None:
            rows = rows.filter(F.col("version") <= version)
        newest = rows.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("newest"))
        return {row.bucket: tuple(row.newest) for row in newest.collect()}  # a row for each bucket

    def versions(self) -> list[int]:
        """Numbers of all versions, oldest first."""
        if not path_exists(self.spark, f"{self.path}/manifest"):
            return []
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest")
        return sorted(row.version for row in rows.filter(F.col("bucket") == WHOLE).collect())

    def store_days(self, version: int | None = None, buckets: set[int] | None = None) -> DataFrame:
        """All store-days, with nulls where history is missing."""
        folders = [
            f"{self.path}/{folder}/bucket={bucket}"
            for bucket, (_, folder) in sorted(self.manifest(version).items())
            if bucket != WHOLE and (buckets is None or bucket in buckets)
        ]
        if not folders:
            return self.spark.createDataFrame([], FEATURES_SCHEMA)
        return self.spark.read.schema(FEATURES_SCHEMA).parquet(*folders)

    def features(self, version: int | None = None) -> DataFrame:
        return drop_incomplete(self.store_days(version)).select(*FEATURE_COLUMNS)

    def totals(self, version: int | None = None) -> DataFrame:
        return self.store_days(version).select("store_id", "date", "total_units", "any_promo")

    def refresh(self, raw: DataFrame, batch: int) -> bool:
        """Add the raw rows of ``batch`` and make the result version ``batch``.
        False if the store holds that batch or a later one."""
        newest = self.versions()
        if newest and batch <= newest[-1]:
            return False
        bucket = F.pmod(F.xxhash64("store_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        new = cut_lineage(daily_totals(clean_sales(raw)).select(bucket, "*"))
        touched = sorted(row.bucket for row in new.select("bucket").distinct().collect())
        folder = f"data/{uuid.uuid4().hex}"
        if touched:
            held = self.store_days(buckets=set(touched)).select(bucket, "store_id", "date", "total_units", "any_promo")
            # One shuffle by bucket serves the totals, the features and the files.
            merged = (
                held.unionByName(new).repartition("bucket").groupBy("bucket", "store_id", "date")
                .agg(F.sum("total_units").alias("total_units"), F.max("any_promo").alias("any_promo"))
            )
            days = window_features(merged, ["bucket", "store_id"])
            days.write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        self._switch(batch, folder, touched)
        log.info("version %d rewrote %d of %d buckets", batch, len(touched), self.buckets)
        return True

    def _switch(self, version: int, folder: str, buckets: list[int]) -> None:
        """Make ``version`` the newest one, by adding a single file."""
        rows = self.spark.createDataFrame([(bucket, folder, version) for bucket in [WHOLE, *buckets]], MANIFEST)
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")

    def changes(self, version: int) -> DataFrame:
        """Feature rows that ``version`` added (``insert``) or gave other values
        (``update``), compared with the version before it."""
        touched = {bucket for bucket, (since, _) in self.manifest(version).items() if since == version}
        new, old = (drop_incomplete(self.store_days(v, touched)) for v in (version, version - 1))
        values = FEATURE_COLUMNS[2:]
        old = old.select("store_id", "date", F.struct(*values).alias("old"))
        changed = F.lit(False)
        for name in values:
            apart = F.abs(F.col(name) - F.col("old")[name])
            changed |= apart > ROUNDING * F.greatest(F.abs(name), F.abs(F.col("old")[name]))
        change = F.when(F.col("old").isNull(), "insert").when(changed, "update")
        return (
            new.join(old, ["store_id", "date"], "left").withColumn("change", change).filter("change IS NOT NULL")
            .select(F.lit(version).cast("int").alias("version"), "store_id", "date", "change", *values)
        )

    def publish_changes(self) -> None:
        """Write the changes of every version after the first that has none
        published yet, so a run that broke off is made up for by the next."""
        for version in self.versions()[1:]:
            path = f"{self.path}/changes/{version}"
            if not path_exists(self.spark, f"{path}/_SUCCESS"):
                self.changes(version).write.mode("overwrite").parquet(path)

    def published_changes(self) -> DataFrame:
        """The change feed: apply it to the first version in order of version
        to have the newest one."""
        folders = [f"{self.path}/changes/{version}" for version in self.versions()[1:]]
        if not folders:
            return self.spark.createDataFrame([], CHANGES_SCHEMA)
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(*folders)


# Load-time cutoff of the initial build, as an instant in UTC.
LOAD_CUTOFF = "2025-06-01T00:00:00Z"
#: Load times at which the versions of the published features table end.
VERSION_LIMITS = ("2025-10-01T00:00:00Z", "2025-11-01T00:00:00Z", "2025-12-01T00:00:00Z")


def refreshed_by_load_time(
    spark: SparkSession, raw: DataFrame, path: str, limits: Sequence[str], without_time: int = 0
) -> FeatureStore:
    """A store with a version for the rows loaded before each of ``limits`` and
    one for those loaded later. Rows without a load time are in version
    ``without_time``."""
    store = FeatureStore(spark, path)
    passed = [(F.col("loaded_at") >= F.to_timestamp(F.lit(limit))).cast("int") for limit in limits]
    version = F.coalesce(sum(passed, F.lit(0)), F.lit(without_time))
    for batch in range(len(limits) + 1):
        store.refresh(raw.filter(version == batch), batch)
    return store


def incremental_feature_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build features from rows loaded before the cutoff, fold in the rest
    incrementally and return the refreshed features table."""
    path = fresh_dir(spark, "feature_store")
    return refreshed_by_load_time(spark, read_raw_units(spark, tables_dir), path, [LOAD_CUTOFF]).features()


def feature_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each refresh of the features table added or changed, for consumers
    that follow by changes alone. Versions are numbered from 1."""
    store = refreshed_by_load_time(
        spark, read_raw_units(spark, tables_dir), fresh_dir(spark, "feature_versions"), VERSION_LIMITS, len(VERSION_LIMITS)
    )
    store.publish_changes()
    return store.published_changes().withColumn("version", F.col("version") + 1)
