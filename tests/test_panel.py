from tillcast.operators.panel import append_frames, select_series, sort_panel
from tillcast.plans.features import store_day_features_plan
from tillcast.plans.uploads import ingest_feed, ingested_rows, raw_units_with_uploads
from tillcast.sources.tables import read_raw_units


def test_select_series_pushes_down(spark, sf001):
    raw = read_raw_units(spark, sf001)
    chosen = select_series(raw, [9001, 10003])
    assert {r.store_id for r in chosen.select("store_id").distinct().collect()} == {9001, 10003}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "In(store_id" in plan


def test_sort_panel_orders_globally(spark, sf001):
    rows = sort_panel(store_day_features_plan(spark, sf001)).select("store_id", "date").collect()
    keys = [(r.store_id, r.date) for r in rows]
    assert keys == sorted(keys)


def test_append_frames_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, k int")
    assert sorted(append_frames(a, b, a).collect()) == sorted(
        [(1, "x"), (1, "x"), (1, "x"), (2, "y")])


def test_raw_units_with_uploads(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/sales_feed_lines.parquet")
    ingest_feed(lines, str(tmp_path / "u"))
    both = raw_units_with_uploads(spark, sf001, str(tmp_path / "u"))
    uploaded = ingested_rows(spark, str(tmp_path / "u")).count()
    assert both.count() == read_raw_units(spark, sf001).count() + uploaded
    assert both.schema == read_raw_units(spark, sf001).schema
