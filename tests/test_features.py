import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillcast.operators.cleaning import clean_sales, cleaning_audit
from tillcast.plans import features as P
from tillcast.schemas import RAW_UNITS_SCHEMA

FEATURE_QUERIES = [
    ("store_day_features", P.store_day_features),
    ("store_day_features", P.store_day_features_plan),
    ("store_sku_features", P.store_sku_features),
    ("store_day_windows", P.store_day_windows),
    ("kept_units", P.clean_sales_table),
    ("cleaning_audit", P.cleaning_audit_table),
    ("store_day_totals", P.daily_totals_table),
    ("feature_summary", P.feature_summary_table),
]


def raw_rows(spark, rows):
    ts = dt.datetime(2022, 2, 1)
    return spark.createDataFrame(
        [(d, s, k, u, p, ts) for d, s, k, u, p in rows], RAW_UNITS_SCHEMA
    )


def test_hand_computed_features(spark):
    start = dt.date(2022, 1, 1)
    rows = [(start + dt.timedelta(days=i), 1, 1, float(10 * (i + 1)), 0) for i in range(10)]
    got = P.build_features(raw_rows(spark, rows)).orderBy("date").collect()
    assert [r.date for r in got] == [dt.date(2022, 1, 8), dt.date(2022, 1, 9), dt.date(2022, 1, 10)]
    assert [(r.total_units, r.dow, r.month, r.lag_1, r.lag_7, r.roll_mean_7, r.roll_mean_28)
            for r in got] == [
        (80.0, 7, 1, 70.0, 10.0, 40.0, 40.0),
        (90.0, 1, 1, 80.0, 20.0, 50.0, 45.0),
        (100.0, 2, 1, 90.0, 30.0, 60.0, 50.0),
    ]


def test_cleaning_keeps_zero_and_drops_faults(spark):
    d = dt.date(2022, 1, 1)
    rows = [(d, 1, 1, 5.0, 0), (d, 1, 2, 0.0, 0), (d, 1, 3, -1.0, 1),
            (d, 1, 4, None, 1), (d, 1, 5, float("nan"), 1)]
    raw = raw_rows(spark, rows)
    assert clean_sales(raw).count() == 2
    totals = P.daily_totals(clean_sales(raw)).collect()
    assert [(r.total_units, r.any_promo) for r in totals] == [(5.0, 0)]
    audit = cleaning_audit(raw).first()
    assert (audit.raw_rows, audit.kept_rows, audit.dropped_rows) == (5, 2, 3)
    assert (audit.null_rows, audit.nan_rows, audit.negative_rows) == (1, 1, 1)
    assert audit.dropped_share == pytest.approx(0.6)


def test_audit_of_empty_input(spark):
    audit = cleaning_audit(raw_rows(spark, [])).collect()
    assert len(audit) == 1
    assert audit[0].raw_rows == 0 and audit[0].dropped_share is None


def test_short_store_gives_no_rows(spark):
    start = dt.date(2022, 1, 1)
    rows = [(start + dt.timedelta(days=i), 1, 1, 1.0, 0) for i in range(7)]
    rows += [(start + dt.timedelta(days=i), 2, 1, 1.0, 0) for i in range(8)]
    got = P.build_features(raw_rows(spark, rows)).collect()
    assert [r.store_id for r in got] == [2]


def test_gaps_count_rows_not_days(spark):
    days = [0, 1, 2, 3, 4, 5, 6, 10, 20]
    rows = [(dt.date(2022, 1, 1) + dt.timedelta(days=i), 1, 1, float(i), 0) for i in days]
    got = P.build_features(raw_rows(spark, rows)).orderBy("date").collect()
    assert [(r.date.day, r.lag_1, r.lag_7) for r in got] == [(11, 6.0, 0.0), (21, 10.0, 1.0)]


def test_later_day_never_changes_earlier_rows(spark):
    start = dt.date(2022, 1, 1)
    rows = [(start + dt.timedelta(days=i), 1, 1, float(i % 5), i % 2) for i in range(40)]
    base = {r.date: r for r in P.build_windows(raw_rows(spark, rows)).collect()}
    changed = rows[:-1] + [(rows[-1][0], 1, 1, 999.0, 1)]
    after = {r.date: r for r in P.build_windows(raw_rows(spark, changed)).collect()}
    for d, row in base.items():
        if d != rows[-1][0]:
            assert after[d] == row


def test_results_ignore_partitioning(spark, sf001):
    raw = P.read_raw_units(spark, sf001)
    a = P.build_features(raw).collect()
    b = P.build_features(raw.repartition(13, F.rand(7))).collect()
    assert sorted(a) == sorted(b)


def test_ordered_write(spark, sf001, tmp_path):
    features, counts = P.run_feature_job(spark, P.read_raw_units(spark, sf001), str(tmp_path / "f"),
                                         str(tmp_path / "a"))
    written = spark.read.parquet(str(tmp_path / "a")).first()
    assert written.asDict() == cleaning_audit(P.read_raw_units(spark, sf001)).first().asDict()
    keys = [(r.store_id, r.date) for r in
            spark.read.parquet(str(tmp_path / "f")).select("store_id", "date").toLocalIterator()]
    assert keys == sorted(keys)
    assert counts["raw_rows"] == counts["kept_rows"] + counts["dropped_rows"]
    assert features.count() == len(keys)


def test_raw_units_csv_roundtrip(spark, odd):
    import math
    from collections import Counter

    back = P.raw_units_csv_roundtrip(spark, odd)
    assert [f.dataType.simpleString() for f in back.schema.fields] == [
        "date", "int", "bigint", "double", "int", "timestamp"]

    def norm(r):
        return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)

    original = Counter(norm(r) for r in P.read_raw_units(spark, odd).collect())
    assert Counter(norm(r) for r in back.collect()) == original


def test_features_csv_roundtrip(spark, odd):
    back = P.features_csv_roundtrip(spark, odd).collect()
    assert sorted(back) == sorted(P.store_day_features_plan(spark, odd).collect())
