import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from tillcast.plans import uploads as U
from tillcast.sources.feed import checked_lines, quarantined, scan_inferred, scan_typed, valid_rows


def split_cells(line, trim):
    if line.endswith("\r"):
        line = line[:-1]
    out = []
    for c in line.split(","):
        c = c.strip(" ") if trim else c
        if len(c) >= 2 and c.startswith('"') and c.endswith('"'):
            c = c[1:-1]
        out.append(c)
    return out


def real_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def long_of(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def double_of(text):
    if not text or text[-1] in "dDfF":
        return None
    try:
        return float(text)
    except ValueError:
        return None


def data_lines(rows):
    return [r for r in rows if r.line_no > 1 and r.line.strip()]


def reference_typed(rows):
    out = []
    for r in data_lines(rows):
        c = split_cells(r.line, trim=True) + [None] * 5
        promo = int(c[4]) if c[4] is not None and re.fullmatch(r"-?[0-9]+", c[4]) else None
        if promo is not None and not -(2**31) <= promo < 2**31:
            promo = None
        out.append((r.feed_file, r.line_no, real_date(c[0]), long_of(c[1]), long_of(c[2]),
                    double_of(c[3]) if c[3] else None, promo))
    return out


def reference_valid(rows):
    out = []
    for r in data_lines(rows):
        c = split_cells(r.line, trim=True)
        if len(c) != 5:
            continue
        date, store, sku = real_date(c[0]), long_of(c[1]), long_of(c[2])
        units = float(c[3]) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", c[3]) else None
        promo = int(c[4]) if c[4] in ("0", "1") else None
        if None in (date, store, sku, units, promo):
            continue
        out.append((r.feed_file, r.line_no, date, store, sku, units, promo))
    return out


def norm(rows):
    return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                  for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_scan_matches_reference(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/sales_feed_lines.parquet")
    assert norm(scan_typed(lines).collect()) == norm(reference_typed(lines.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_valid_lines_match_reference(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/sales_feed_lines.parquet")
    got = [r[:7] for r in valid_rows(checked_lines(lines)).collect()]
    assert norm(got) == norm(reference_valid(lines.collect()))
    checked = checked_lines(lines)
    assert checked.count() == len(list(data_lines(lines.collect())))
    assert checked.filter("reason is null").count() == len(got)
    bad = quarantined(checked)
    assert bad.count() == checked.count() - len(got)
    assert bad.filter("reason is null or line is null").count() == 0


def test_inferred_scan_types_and_text(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/sales_feed_lines.parquet")
    out = scan_inferred(lines)
    assert [f.dataType.simpleString() for f in out.schema.fields[2:]] == ["string"] * 5
    rows = {(r.feed_file, r.line_no): r for r in out.collect()}
    for r in data_lines(lines.collect()):
        c = split_cells(r.line, trim=False) + [None] * 5
        want = tuple(None if v == "" else v for v in c[:5])
        assert tuple(rows[(r.feed_file, r.line_no)])[2:] == want


def test_lines_of_white_space_are_skipped(spark):
    lines = ["date,store_id,sku_id,units_sold,promo_flag", "", "  ", "\t", " \r", ",,,,", "2025-01-01,1,2,3,0"]
    rows = [("a.csv", i, line, None) for i, line in enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, "feed_file string, line_no long, line string, uploaded_at timestamp")
    for scan in (scan_inferred, scan_typed):
        assert sorted(r.line_no for r in scan(df).collect()) == [6, 7]


def test_inferred_types_narrow_when_clean(spark):
    # Made-up upload with clean cells only.
    lines = spark.createDataFrame(
        [("f", 1, "date,store_id,sku_id,units_sold,promo_flag", dt.datetime(2024, 1, 1)),
         ("f", 2, "2024-01-02,1,3000000000,2.5,0", dt.datetime(2024, 1, 1)),
         ("f", 3, "2024-01-03,2,3000000001,NaN,", dt.datetime(2024, 1, 1)),
         ("f", 4, "", dt.datetime(2024, 1, 1))],
        "feed_file string, line_no bigint, line string, uploaded_at timestamp")
    out = scan_inferred(lines)
    assert [f.dataType.simpleString() for f in out.schema.fields[2:]] == \
        ["date", "int", "bigint", "double", "int"]
    assert out.count() == 2


def test_ingest_is_idempotent_and_quarantines(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/sales_feed_lines.parquet")
    path = str(tmp_path / "uploads")
    first = U.ingest_feed(lines, path)
    assert first == checked_lines(lines).count()
    assert U.ingest_feed(lines, path) == 0
    valid = U.ingested_rows(spark, path).count()
    bad = U.quarantine(spark, path)
    assert valid + bad.count() == first
    assert bad.filter("reason is null or line is null").count() == 0


def test_valid_lines_join_the_raw_units_once(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/sales_feed_lines.parquet")
    path = str(tmp_path / "uploads")
    before = U.read_raw_units(spark, sf0001)
    valid = valid_rows(checked_lines(lines)).withColumnRenamed("uploaded_at", "loaded_at").select(before.columns)
    for _ in range(2):
        U.ingest_feed(lines, path)
        after = U.raw_units_with_uploads(spark, sf0001, path)
        assert norm(after.exceptAll(before).collect()) == norm(valid.collect())


def test_unfinished_load_is_loaded_again(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/sales_feed_lines.parquet")
    path = str(tmp_path / "uploads")
    # Lines of a load that broke off before it was finished, made up for the test.
    checked_lines(lines).limit(5).withColumn("status", F.lit("valid")).write.partitionBy("status").parquet(
        f"{path}/lines/load=load-broken")
    assert U.ingested_rows(spark, path).count() == 0
    U.ingest_feed(lines, path)
    assert U.ingested_rows(spark, path).count() == valid_rows(checked_lines(lines)).count()


def test_merge_hashes_its_rows(spark, sf0001, capsys):
    units = U.read_raw_units(spark, sf0001)
    lines = spark.read.parquet(f"{sf0001}/sales_feed_lines.parquet").limit(0)
    U.latest_sales(U.sales_candidates(units, checked_lines(lines))).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate(keys=[store_id" in plan and "max_by(units_sold" in plan


def test_merge_latest_load_wins(spark, tmp_path):
    ts = dt.datetime
    units = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, 1, 5.0, 0, ts(2024, 1, 2)),
         (dt.date(2024, 1, 1), 1, 1, 5.0, 0, ts(2024, 1, 2)),
         (dt.date(2024, 1, 1), 1, 2, 7.0, 0, ts(2024, 1, 2)),
         (dt.date(2024, 1, 1), 1, 2, -1.0, 1, ts(2024, 1, 9)),
         (dt.date(2024, 1, 1), 1, 3, 9.0, 0, ts(2024, 1, 5))],
        "date date, store_id bigint, sku_id bigint, units_sold double, promo_flag int, "
        "loaded_at timestamp")
    # Made-up upload lines restating two of the keys.
    lines = spark.createDataFrame(
        [("a.csv", 1, "date,store_id,sku_id,units_sold,promo_flag", ts(2024, 1, 5)),
         ("a.csv", 2, "2024-01-01,1,3,11,0", ts(2024, 1, 5)),
         ("b.csv", 1, "date,store_id,sku_id,units_sold,promo_flag", ts(2024, 1, 5)),
         ("b.csv", 2, "2024-01-01,1,3,12,1", ts(2024, 1, 5)),
         ("b.csv", 3, "2024-01-02,1,3,13,0", ts(2024, 1, 5)),
         ("b.csv", 4, "2024-01-02,1,3,14,0", ts(2024, 1, 5))],
        "feed_file string, line_no bigint, line string, uploaded_at timestamp")
    path = str(tmp_path / "current")
    candidates = U.sales_candidates(units, checked_lines(lines))
    U.upsert_current_sales(candidates, path)
    got = {(r.sku_id, r.date.day): (r.units_sold, r.source) for r in U.current_sales(spark, path).collect()}
    assert got == {(1, 1): (5.0, "units"), (2, 1): (-1.0, "units"), (3, 1): (12.0, "feed"),
                   (3, 2): (14.0, "feed")}
    U.upsert_current_sales(candidates, path)
    again = {(r.sku_id, r.date.day): (r.units_sold, r.source) for r in U.current_sales(spark, path).collect()}
    assert again == got and U.current_sales(spark, path).count() == 4
