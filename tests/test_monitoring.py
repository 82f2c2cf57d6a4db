import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tillcast.plans.features import build_features
from tillcast.plans.forecasting import deployed_state
from tillcast.plans.monitoring import match_requests, request_store_match, served_forecast_accuracy
from tillcast.schemas import FEATURE_ORDER, RAW_UNITS_SCHEMA

START = dt.date(2024, 1, 1)
SENT = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def features(spark):
    """Made-up sales: stores 1 and 2 sell the same, store 3 differs."""
    rows = [(START + dt.timedelta(days=i), s, 1, float(100 + i * i % 23 + (s == 3)), 0, SENT)
            for s in (1, 2, 3) for i in range(30)]
    return build_features(spark.createDataFrame(rows, RAW_UNITS_SCHEMA))


def body(features, store, last_index, change=lambda r: r):
    """A request as a client would send it, ending on the given feature row."""
    rows = sorted(features.filter(F.col("store_id") == store).collect(), key=lambda r: r.date)
    return json.dumps({"history": [change({f: r[f] for f in FEATURE_ORDER}) for r in rows[last_index - 13:last_index + 1]]})


@pytest.fixture(scope="module")
def requests(spark, features):
    rounded = body(features, 3, 15, lambda r: r | {f: round(r[f], 2) for f in ("roll_mean_7", "roll_mean_28")})
    rows = [
        ("same", SENT, body(features, 2, 14)), ("same", SENT, body(features, 2, 14)),
        ("rounded", SENT, rounded), ("latest", SENT, body(features, 3, 22)),
        ("other", SENT, body(features, 3, 15, lambda r: r | {"lag_1": r["lag_1"] + 1})),
        ("far mean", SENT, body(features, 3, 15, lambda r: r | {"roll_mean_7": r["roll_mean_7"] + 0.02})),
        ("broken", SENT, rounded[:-5]),
    ]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")


def test_matches_store_and_day(features, requests):
    def day(i):
        return START + dt.timedelta(days=7 + i)

    got = sorted((r.request_id, r.store_id, r.last_date) for r in match_requests(requests, features).collect())
    assert got == [("broken", None, None), ("far mean", None, None), ("latest", 3, day(22)), ("other", None, None),
                   ("rounded", 3, day(15)), ("same", 1, day(14)), ("same", 1, day(14))]


def test_tables(spark, sf001):
    matches = request_store_match(spark, sf001)
    found = matches.filter("store_id IS NOT NULL").groupBy("store_id").count().collect()
    accuracy = served_forecast_accuracy(spark, sf001).collect()
    assert found and {r.store_id: r["count"] for r in found} == {r.store_id: r.n + r.pending for r in accuracy}
    assert matches.count() == spark.read.parquet(f"{sf001}/store_requests.parquet").count()
