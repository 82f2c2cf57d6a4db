import datetime as dt
import os
import time

import numpy as np
import pytest
from tillcast.plans.features import build_features
from tillcast.plans.serving import score_requests
from tillcast.plans.uploads import ingest_feed, ingested_rows
from tillcast.operators.aggregation import daily_totals
from tillcast.operators.cleaning import clean_sales, cleaning_audit
from tillcast.schemas import RAW_UNITS_SCHEMA
from tillcast.streaming import jobs


def write_file(df, folder, stamp):
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    df.coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        if not name.startswith((".", "_")):
            os.utime(os.path.join(folder, name), (stamp, stamp))


def made_up_units(spark):
    start = dt.date(2022, 1, 1)
    early, late = [], []
    for s in (1, 2):
        for i in range(40):
            row = (start + dt.timedelta(days=i), s, 1, float(i % 9), i % 2,
                   dt.datetime(2022, 3, 1))
            (late if (s == 1 and i in (5, 20)) else early).append(row)
    # Faulty and late rows, made up for the test.
    late.append((start + dt.timedelta(days=50), 1, 2, None, 1, dt.datetime(2022, 3, 2)))
    late.append((start + dt.timedelta(days=3), 2, 2, 4.0, 0, dt.datetime(2022, 3, 2)))
    late.append((start + dt.timedelta(days=3), 2, 2, 4.0, 0, dt.datetime(2022, 3, 2)))
    return (spark.createDataFrame(early, RAW_UNITS_SCHEMA),
            spark.createDataFrame(late, RAW_UNITS_SCHEMA))


def test_features_stream_survives_restart(spark, tmp_path):
    early, late = made_up_units(spark)
    folder, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    base = time.time() - 1000
    write_file(early, folder, base)
    jobs.stream_store_days(jobs.raw_units_stream(spark, folder), table, ckpt, with_features=True)
    assert sorted(jobs.read_stream_features(spark, table).collect()) == \
        sorted(build_features(early).collect())
    write_file(late, folder, base + 1)
    # A restart on the same checkpoint picks up only the new file.
    jobs.stream_store_days(jobs.raw_units_stream(spark, folder), table, ckpt, with_features=True)
    both = early.unionByName(late)
    assert sorted(jobs.read_stream_features(spark, table).collect()) == \
        sorted(build_features(both).collect())
    assert sorted(jobs.read_stream_totals(spark, table).collect()) == \
        sorted(daily_totals(clean_sales(both)).collect())
    jobs.stream_store_days(jobs.raw_units_stream(spark, folder), table, ckpt, with_features=True)
    assert sorted(jobs.read_stream_totals(spark, table).collect()) == \
        sorted(daily_totals(clean_sales(both)).collect())


def test_a_batch_gives_only_rows_that_look_back_on_changed_days():
    held = np.array([(d, d % 9, 0) for d in range(0, 400, 2)], jobs.DAY)
    days, changed = jobs.merged_days(held, np.array([(101, 3.0, 1), (101, 2.0, 0), (300, 1.0, 1)], jobs.DAY))
    assert len(days) == 201 and days["units"][changed].tolist() == [5.0, 300 % 9 + 1]
    rows = jobs.reached_rows(days, changed)
    assert len(rows) == 2 * 29
    before, after = (jobs.reached_rows(d, np.arange(len(d))) for d in (held, days))
    same = after.merge(before, how="left", indicator=True)["_merge"] == "both"
    assert set(after["date"][~same]) <= set(rows["date"])


@pytest.mark.parametrize("with_features", [False, True])
def test_table_of_changes_starts_anew(spark, tmp_path, monkeypatch, with_features):
    monkeypatch.setattr(jobs, "PERIOD", 2)
    early, late = made_up_units(spark)
    folder, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    parts = [*early.randomSplit([0.5, 0.5], seed=1), *late.randomSplit([0.5, 0.5], seed=1), late]
    for i, part in enumerate(parts):
        write_file(part, folder, time.time() - 1000 + i)
        jobs.stream_store_days(jobs.raw_units_stream(spark, folder), table, ckpt, with_features)
    whole = early.unionByName(late).unionByName(late)
    assert sorted(jobs.read_stream_totals(spark, table).collect()) == sorted(daily_totals(clean_sales(whole)).collect())
    if with_features:
        assert sorted(jobs.read_stream_features(spark, table).collect()) == sorted(build_features(whole).collect())


def test_audit_stream_counts_each_row_once(spark, tmp_path):
    early, late = made_up_units(spark)
    folder, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    write_file(early, folder, time.time() - 1000)
    jobs.stream_cleaning_audit(jobs.raw_units_stream(spark, folder), table, ckpt)
    write_file(late, folder, time.time() - 999)
    jobs.stream_cleaning_audit(jobs.raw_units_stream(spark, folder), table, ckpt)
    jobs.stream_cleaning_audit(jobs.raw_units_stream(spark, folder), table, ckpt)
    assert spark.read.parquet(table).collect() == cleaning_audit(early.unionByName(late)).collect()


def test_upload_stream_equals_batch_ingest(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/sales_feed_lines.parquet")
    folder = tmp_path / "in"
    files = {}
    for r in lines.orderBy("feed_file", "line_no").collect():
        files.setdefault((r.feed_file, r.uploaded_at), []).append(r.line)
    for i, ((name, at), body) in enumerate(sorted(files.items(), key=lambda kv: kv[0][1])):
        micros = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) \
            if at.tzinfo is None else int(at.timestamp() * 1_000_000)
        path = folder / f"uploaded={micros}" / f"feed_file={name}" / "lines.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in body), newline="")
    jobs.stream_upload_ingest(jobs.upload_stream(spark, str(folder), 2), str(tmp_path / "t"),
                              str(tmp_path / "c"))
    got = ingested_rows(spark, str(tmp_path / "t")).collect()
    ingest_feed(lines, str(tmp_path / "batch"))
    want = ingested_rows(spark, str(tmp_path / "batch")).collect()
    assert sorted(got) == sorted(want)
