import datetime as dt

import numpy as np
import pytest

from tillcast.plans.evaluation import feature_drift, feature_drift_report, test_rows as holdout_rows
from tillcast.plans.features import build_features, region_features, region_store_features
from tillcast.schemas import RAW_UNITS_SCHEMA


def test_region_takes_every_spelling_and_no_null(spark):
    start, loaded = dt.date(2022, 1, 1), dt.datetime(2022, 3, 1)
    rows = [(start + dt.timedelta(days=i), s, 1, float(s + i), 0, loaded) for s in (1, 2, 3, 4) for i in range(12)]
    raw = spark.createDataFrame(rows, RAW_UNITS_SCHEMA)
    stores = spark.createDataFrame([(1, " north "), (2, "NORTH"), (3, None), (4, "South")], "store_id long, region string")
    want = sorted(r for r in build_features(raw).collect() if r.store_id in (1, 2))
    assert want and sorted(region_features(raw, stores, "North").collect()) == want


def test_region_features_of_table(spark, sf001):
    assert region_store_features(spark, sf001).count() > 0


def test_drift_matches_numpy(spark, sf001):
    rows = holdout_rows(spark, sf001).toPandas()
    for row in feature_drift_report(spark, sf001).collect():
        values = rows[row.feature].to_numpy(float)
        assert row.n == len(values)
        assert row.holdout_mean == pytest.approx(values.mean())
        assert row.holdout_std == pytest.approx(np.std(values))
        assert row.mean_shift == pytest.approx((values.mean() - row.train_mean) / row.train_scale)


def test_drift_without_rows_or_scale(spark):
    scaler = spark.createDataFrame([("a", 0, 1.0, 0.0)], "feature string, position int, mean double, scale double")
    none = spark.createDataFrame([], "a double")
    assert tuple(feature_drift(none, scaler).first()) == ("a", 0, 0, 1.0, 0.0, None, None, None, None)
    some = spark.createDataFrame([(3.0,)], "a double")
    assert tuple(feature_drift(some, scaler).first()) == ("a", 0, 1, 1.0, 0.0, 3.0, 0.0, None, None)
