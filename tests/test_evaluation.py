import datetime as dt

import pytest
from tillcast.operators.scaling import fit_scaler, standardize
from tillcast.operators.split import chronological_split
from tillcast.plans import evaluation as E

QUERIES = [
    ("split_features", E.split_features),
    ("split_summary", E.split_summary_table),
    ("training_scaler", E.fitted_scaler),
    ("rolling_mean_errors", E.rolling_mean_errors),
    ("store_error_metrics", E.store_error_metrics),
    ("naive_baseline", E.naive_baseline_errors),
    ("baseline_comparison", E.baseline_comparison),
]


def feature_rows(spark, stores):
    """Consecutive daily feature rows: stores maps store_id to (first day, n)."""
    rows = []
    for store, (first, n) in stores.items():
        for i in range(n):
            d = first + dt.timedelta(days=i)
            v = float(100 + store * 10 + (i % 7))
            rows.append((store, d, v, i % 2, d.isoweekday() % 7 + 1, d.month,
                         v - 1, v - 2, v - 3, v - 4))
    return spark.createDataFrame(
        rows,
        "store_id bigint, date date, total_units double, any_promo int, dow int, month int, "
        "lag_1 double, lag_7 double, roll_mean_7 double, roll_mean_28 double",
    )


def test_scaler_hand_computed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "total_units double")
    s = fit_scaler(df, ["total_units"]).first()
    assert s.mean == pytest.approx(1.0) and s.scale == pytest.approx(0.816497, abs=1e-6)
    z = standardize(df.selectExpr("1L as store_id", "date'2022-01-01' as date",
                                  "'train' as split", "total_units"),
                    fit_scaler(df, ["total_units"]), ["total_units"]).collect()
    assert sorted(r.total_units for r in z) == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "total_units double")
    assert fit_scaler(const, ["total_units"]).first().scale == 1.0


def test_empty_input(spark):
    from tillcast.operators.split import split_summary
    from tillcast.plans.features import feature_summary

    empty = feature_rows(spark, {})
    split = chronological_split(empty)
    assert split.count() == 0
    assert sorted(tuple(r) for r in split_summary(split).collect()) == [("test", 0, 0), ("train", 0, 0)]
    scaler = fit_scaler(split.filter("split = 'train'")).collect()
    assert len(scaler) == 8 and all(r.mean is None and r.scale is None for r in scaler)
    assert tuple(feature_summary(empty).first()) == (0, 0)
