import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tillcast.plans import refresh
from tillcast.plans.features import build_features
from tillcast.plans.refresh import FeatureStore, refreshed_by_load_time
from tillcast.schemas import FEATURE_COLUMNS, RAW_UNITS_SCHEMA
from tillcast.sources.tables import read_raw_units
from tillcast.sql import statement

CUTOFF = "2025-06-01T00:00:00Z"


def files_of(path):
    found = [os.path.join(root, name) for root, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    return {file: os.stat(file).st_mtime_ns for file in found}


def test_refresh_equals_full_build(spark, sf001, tmp_path):
    raw = read_raw_units(spark, sf001)
    store = refreshed_by_load_time(spark, raw, str(tmp_path / "fs"), [CUTOFF])
    want = sorted(build_features(raw).collect())
    assert sorted(store.features().collect()) == want
    before = files_of(tmp_path / "fs")
    assert not store.refresh(raw.filter(F.col("loaded_at") >= F.to_timestamp(F.lit(CUTOFF))), batch=1)
    assert files_of(tmp_path / "fs") == before
    early = raw.filter(F.col("loaded_at") < F.to_timestamp(F.lit(CUTOFF)))
    assert sorted(store.features(version=0).collect()) == sorted(build_features(early).collect())


def rows_of(day_units, loaded, store=1):
    start = dt.date(2022, 1, 1)
    return [(start + dt.timedelta(days=i), store, 1, float(u), 0, loaded) for i, u in day_units]


def test_late_row_rewrites_only_its_bucket(spark, tmp_path):
    t0 = dt.datetime(2022, 3, 1)
    rows = [row for s in range(1, 9) for row in rows_of([(i, 10 + i) for i in range(30) if (s, i) != (1, 10)], t0, s)]
    raw = spark.createDataFrame(rows, RAW_UNITS_SCHEMA)
    store = FeatureStore(spark, str(tmp_path / "fs"))
    assert store.refresh(raw, batch=0)
    before, folders = files_of(tmp_path / "fs"), store.manifest()
    # A late row creating a store-day that was missing, which shifts later lags.
    late = spark.createDataFrame(rows_of([(10, 500)], dt.datetime(2022, 4, 1)), RAW_UNITS_SCHEMA)
    assert store.refresh(late, batch=1)
    assert sorted(store.features().collect()) == sorted(build_features(raw.unionByName(late)).collect())
    assert before.items() <= files_of(tmp_path / "fs").items()
    assert len([b for b, named in store.manifest().items() if b >= 0 and folders[b] != named]) == 1


def test_new_batch_counts_in_full_whatever_its_load_time(spark, tmp_path):
    t0 = dt.datetime(2022, 3, 1)
    raw = spark.createDataFrame(rows_of([(i, 10) for i in range(30)], t0), RAW_UNITS_SCHEMA)
    store = FeatureStore(spark, str(tmp_path / "fs"))
    store.refresh(raw, batch=0)
    for batch, loaded in enumerate((t0, None, t0 - dt.timedelta(days=9)), start=1):
        more = spark.createDataFrame(rows_of([(29, 5)], loaded), RAW_UNITS_SCHEMA)
        assert store.refresh(more, batch)
        raw = raw.unionByName(more)
        assert sorted(store.features().collect()) == sorted(build_features(raw).collect())


def test_rows_without_a_load_time_count(spark, tmp_path):
    loaded = [None, dt.datetime(2022, 3, 1), dt.datetime(2022, 5, 1)]
    rows = [row for i in range(30) for row in rows_of([(i, 10)], loaded[i % 3])]
    raw = spark.createDataFrame(rows, RAW_UNITS_SCHEMA)
    store = refreshed_by_load_time(spark, raw, str(tmp_path / "fs"), ["2022-04-01T00:00:00Z"])
    assert sorted(store.features().collect()) == sorted(build_features(raw).collect())


def test_broken_refresh_leaves_the_old_version(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame(rows_of([(i, 10) for i in range(30)], None), RAW_UNITS_SCHEMA)
    more = spark.createDataFrame(rows_of([(29, 5)], None), RAW_UNITS_SCHEMA)
    store = FeatureStore(spark, str(tmp_path / "fs"))
    store.refresh(raw, batch=0)
    with monkeypatch.context() as broken:  # the files are written, the switch is not made
        broken.setattr(store, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.refresh(more, batch=1)
    assert sorted(store.features().collect()) == sorted(build_features(raw).collect())
    assert store.refresh(more, batch=1)
    assert sorted(store.features().collect()) == sorted(build_features(raw.unionByName(more)).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_feed_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(refresh.feature_change_feed(spark, tables), duck(tables), statement("tillcast.plans", "feature_changes"))


def test_changes_lead_from_the_first_version_to_the_last(spark, sf001, tmp_path):
    raw = read_raw_units(spark, sf001)
    store = refreshed_by_load_time(spark, raw, str(tmp_path / "fs"), refresh.VERSION_LIMITS)
    rows = {(r.store_id, r.date): r for r in store.features(version=0).collect()}
    for _ in range(2):  # publishing again adds nothing
        store.publish_changes()
    for change in sorted(store.published_changes().collect()):
        key = change.store_id, change.date
        assert (change.change == "insert") == (key not in rows)
        rows[key] = change
    want = build_features(raw).collect()
    assert {k: tuple(r[c] for c in FEATURE_COLUMNS) for k, r in rows.items()} == {(r.store_id, r.date): tuple(r) for r in want}
