import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillcast.operators.faults import flag_smallest, inject_faults
from tillcast.operators.synthetic import date_spine, panel_grid, seasonal_profile, synthesize_sales
from tillcast.plans import synthetic as S


def test_date_spine_and_profile(spark):
    dates = date_spine(spark, "2022-01-01", "2025-12-31")
    assert dates.count() == 1461
    prof = {r.date: r for r in seasonal_profile(dates, 2022).collect()}
    fri, thu = prof[dt.date(2022, 1, 7)], prof[dt.date(2022, 1, 6)]
    assert fri.weekly == 1.25 and thu.weekly == 0.95
    assert prof[dt.date(2022, 1, 9)].weekly == 1.25  # Sunday
    assert prof[dt.date(2023, 6, 1)].trend == pytest.approx(1.05)
    want = 1 + 0.35 * math.sin(2 * math.pi * 32 / 365.25 + 1.2)
    assert prof[dt.date(2022, 2, 1)].annual == pytest.approx(want)


def test_panel_grid_leaves_out_orphans(spark, sf001):
    grid = S.listed_panel(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/sku_day_units.parquet")
    stores = spark.read.parquet(f"{sf001}/store_master.parquet")
    skus = spark.read.parquet(f"{sf001}/sku_master.parquet")
    pairs = {(r.store_id, r.sku_id) for r in raw.select("store_id", "sku_id").distinct().collect()}
    listed = {r.store_id for r in stores.collect()}
    known = {r.sku_id for r in skus.collect()}
    want = {p for p in pairs if p[0] in listed and p[1] in known}
    assert grid.count() == len(want) * 1461
    assert {(r.store_id, r.sku_id) for r in grid.select("store_id", "sku_id").distinct().collect()} == want
    factor = {r.store_id: r.traffic_factor for r in stores.collect()}
    pop = {r.sku_id: r.popularity for r in skus.collect()}
    r = grid.first()
    assert r.base == pytest.approx(factor[r.store_id] * pop[r.sku_id])


def test_synthetic_sales_are_repeatable_and_partition_free(spark):
    stores = spark.createDataFrame([(1, 100.0), (2, 50.0)], "store_id bigint, traffic_factor double")
    skus = spark.createDataFrame([(10, 2.0), (11, 0.5)], "sku_id bigint, popularity double")
    pairs = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 10), (2, 99)],
                                  "store_id bigint, sku_id bigint")
    dates = date_spine(spark, "2022-01-01", "2022-12-31")
    grid = panel_grid(pairs, stores, skus, "2022-01-01", "2022-12-31")
    a = synthesize_sales(grid, seasonal_profile(dates, 2022)).collect()
    b = synthesize_sales(grid.repartition(7), seasonal_profile(dates, 2022)).collect()
    assert len(a) == 3 * 365 and sorted(a) == sorted(b)
    assert all(r.units_sold >= 0 and r.units_sold == round(r.units_sold) for r in a)


def test_flag_smallest_is_exact(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000 / 5000.0 + 0.00001).alias("s"),
                                  F.col("id"))
    for k in (0, 1, 37, 2500, 4999, 5000):
        got = flag_smallest(df, "s", k, 5000, bucket_rows=100).filter("chosen")
        assert got.count() == k
        if k:
            assert got.agg(F.max("s")).first()[0] <= df.orderBy("s").limit(k).agg(F.max("s")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inject_faults_exact_counts_and_multiset(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/sku_day_units.parquet")
    clean = raw.filter("units_sold is not null and not isnan(units_sold) and units_sold >= 0")
    n = clean.count()
    k = math.floor(0.002 * n)
    out = inject_faults(clean)
    rows = out.collect()
    assert len(rows) == n
    assert sum(r.units_sold == -1 for r in rows) == k // 2
    assert sum(r.units_sold is None for r in rows) == k - k // 2

    def rest(rs):
        return Counter(tuple(v for f, v in r.asDict().items() if f != "units_sold") for r in rs)

    assert rest(rows) == rest(clean.collect())
    again = inject_faults(clean.repartition(5))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rows))
