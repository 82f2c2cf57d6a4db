import json
import math

import pytest
from pyspark.sql import functions as F

from tillcast.operators.validation import validate_requests
from tillcast.plans import serving as S
from tillcast.plans.forecasting import deployed_state
from tillcast.schemas import FEATURE_ORDER, INT_FEATURES
from tillcast.sources.requests import parse_requests


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def lenient(v, is_int):
    d = _num(v)
    if d is None or not math.isfinite(d):
        return None
    if is_int:
        if d != math.floor(d) or not -(2**31) <= d <= 2**31 - 1:
            return None
        return int(d)
    return d


def reference_parse(body):
    """The lenient request rules in plain Python, one body at a time."""
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("history"), list):
        return None
    out = []
    for e in obj["history"]:
        if not isinstance(e, dict):
            out.append(None)
        else:
            out.append(tuple(lenient(e.get(f), f in INT_FEATURES) for f in FEATURE_ORDER))
    return out


def reference_valid(history):
    return (history is not None and all(r is not None and None not in r for r in history)
            and len(history) == 14)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_reference(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/forecast_requests.parquet")
    bodies = {r.request_id + str(r.received_at): r.body for r in raw.collect()}
    parsed = parse_requests(raw).collect()
    assert len(parsed) == raw.count()
    for row in parsed:
        want = reference_parse(bodies[row.request_id + str(row.received_at)])
        got = None if row.history is None else [None if r is None else tuple(r) for r in row.history]
        assert got == want, bodies[row.request_id + str(row.received_at)][:200]
        assert row.n_records == (None if want is None else len(want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_reference(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/forecast_requests.parquet")
    rows = validate_requests(parse_requests(raw)).collect()
    bodies = {r.request_id + str(r.received_at): r.body for r in raw.collect()}
    for row in rows:
        history = reference_parse(bodies[row.request_id + str(row.received_at)])
        assert row.valid == reference_valid(history)
        assert (row.error is None) == row.valid
        if history is not None and all(r is not None and None not in r for r in history) \
                and len(history) != 14:
            assert row.error == f"history must contain exactly 14 records, got {len(history)}"


def test_made_up_requests(spark):
    record = {f: 1 for f in FEATURE_ORDER}
    # Made-up request bodies covering the lenient rules.
    bodies = [
        json.dumps({"history": [record] * 14}),
        json.dumps({"history": [dict(record, dow=3.0)] * 14}),
        json.dumps({"history": [dict(record, dow="3")] * 14}),
        json.dumps({"history": [dict(record, month=13, extra="x")] * 14, "meta": 1}),
        json.dumps({"history": [dict(record, dow=3.5)] * 14}),
        json.dumps({"history": [dict(record, lag_1=True)] * 14}),
        json.dumps({"history": [record] * 13}),
        json.dumps({"history": [record] * 15}),
        json.dumps({"history": []}),
        json.dumps({"records": [record] * 14}),
        json.dumps({"history": [record] * 14})[:-5],
        "",
        json.dumps({"history": [record] * 13 + [3]}),
        json.dumps({"history": [record] * 14}) + " trailing",
    ]
    df = spark.createDataFrame([(str(i), None, b) for i, b in enumerate(bodies)],
                               "request_id string, received_at timestamp, body string")
    got = {r.request_id: r for r in validate_requests(parse_requests(df)).collect()}
    assert [got[str(i)].valid for i in range(len(bodies))] == [
        True, True, True, True, False, False, False, False, False, False, False, False, False,
        False]
    assert got["6"].error == "history must contain exactly 14 records, got 13"
    assert got["7"].error == "history must contain exactly 14 records, got 15"
    assert got["8"].error == "history must contain exactly 14 records, got 0"
    assert "not an object" in got["12"].error


def test_odd_json_is_judged_by_its_fields(spark):
    # Made-up records and bodies: each has the value that field "dow" and then "lag_1" should take.
    fields = {
        "1e7": (10_000_000, 1e7), '"1e7"': (None, 1e7), '"1.0E7"': (None, 1e7), "3.0": (3, 3.0), '" 5.0\\t"': (5, 5.0),
        "1.5": (None, 1.5), "1.5e1": (15, 15.0), "1e-7": (None, 1e-7), "3e9": (None, 3e9), "true": (None, None),
        '"5d"': (None, None), "{}": (None, None), "[1]": (None, None), "null": (None, None), '""': (None, None),
        '"+4"': (4, 4.0), '".5"': (None, 0.5), '"1e999"': (None, None), '"Infinity"': (None, None), "-0": (0, 0.0),
    }
    whole = [[value] for value in fields.values()]
    bodies = ['{"history": [{"x": 1, "dow": %s, "x": 2, "lag_1": %s}]}' % (text, text) for text in fields]
    more = {
        '{"a": 1, "a": 2, "history": [{"dow": 1}], "digest": [3]}': [(1, None)],
        '{"history": [{"dow": 1}, 5, "{}", null, [1], {"lag_1": 2}]}': [(1, None), None, None, None, None, (None, 2.0)],
        '{"history": []}': [], ' \n{"history": []}\t': [], '{"history": []} x': None, '{"history": []}] {"a": 1}': None,
        '{"history": []}, {"history": []}': None, '[{"history": []}]': None, '{"history": {}}': None, '{"history": null}': None,
        "{'history': []}": None, '"{}"': None, "": None, "{}": None, '{"history": [{"dow": 1}]': None, "7": None,
    }
    bodies, whole = [*bodies, *more, None], [*whole, *more.values(), None]
    rows = [(str(i), None, body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")
    found = {int(r.request_id): r for r in parse_requests(df).collect()}
    for i, want in enumerate(whole):
        history = found[i].history
        got = None if history is None else [r if r is None else (r.dow, r.lag_1) for r in history]
        assert (got, found[i].n_records) == (want, None if want is None else len(want)), bodies[i]


def test_odd_numbers_and_keys_are_scored(spark, sf0001):
    record = json.dumps({f: 1 for f in FEATURE_ORDER})
    # Made-up bodies: the plain request, and the same one written in odd ways.
    odd = record.replace('"dow": 1', '"dow": 1e0, "x": 1, "x": 2')
    bodies = ['{"history": [%s]}' % ", ".join([r] * 14) for r in (record, odd)]
    bodies.append('{"a": 1, "a": [], ' + bodies[0][1:])
    rows = [(str(i), None, body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")
    assert all(r.valid for r in validate_requests(parse_requests(df)).collect())
    scored = S.score_requests(df, deployed_state(spark, sf0001)).collect()
    assert len({r.predicted_units_next_day for r in scored}) == 1 and scored[0].error is None


def test_batch_scoring_one_row_per_request(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/forecast_requests.parquet")
    out = S.request_batch_scoring(spark, sf001)
    assert out.count() == raw.count()
    bad = out.filter("error is not null")
    assert bad.filter("predicted_units_next_day is not null").count() == 0
    assert out.filter("error is null and predicted_units_next_day is null").count() == 0
    valid = validate_requests(parse_requests(raw)).filter("valid").count()
    assert out.filter("error is null").count() == valid


def test_payloads_are_valid_requests(spark, sf001, tmp_path):
    from tillcast.operators.requests import build_requests
    from tillcast.plans.features import store_day_features_plan
    from tillcast.plans.forecasting import write_request_payloads

    requests = build_requests(store_day_features_plan(spark, sf001))
    out = write_request_payloads(requests, str(tmp_path / "p"))
    full = {r.store_id: r for r in requests.filter("not short").collect()}
    rows = out.collect()
    assert {r.store_id for r in rows} == set(full)
    for r in rows:
        assert json.loads(r.body) == {"history": [rec.asDict() for rec in full[r.store_id].history]}
        assert (r.first_date, r.last_date) == (full[r.store_id].first_date, full[r.store_id].last_date)
    lines = spark.read.text(str(tmp_path / "p")).selectExpr(
        "cast(null as string) as request_id", "cast(null as timestamp) as received_at", "value as body")
    checked = validate_requests(parse_requests(lines)).collect()
    assert len(checked) == len(full) and all(c.valid for c in checked)


# Made-up bodies: one valid request, and what must not pass for JSON.
RECORD = (
    '{"total_units": 1.5, "any_promo": 0, "dow": "5.0", "month": 3.0, "lag_1": " 1e3 ", '
    '"lag_7": "5d", "roll_mean_7": null, "roll_mean_28": true}'
)
VALID = '{"history": [' + RECORD + "]}"


@pytest.mark.parametrize(
    ("body", "records"),
    [
        (VALID, 1),
        ("\n\t" + VALID + "\n", 1),
        (VALID + " junk}", None),
        (VALID + VALID, None),
        (VALID + "] x", None),
        (VALID + "} x", None),
        (VALID.replace('"', "'"), None),
        ("[1]", None),
        ("", None),
        (None, None),
    ],
)
def test_body_must_be_one_json_object(spark, body, records):
    sent = spark.createDataFrame([("a", body)], "request_id string, body string")
    row = parse_requests(sent.withColumn("received_at", F.current_timestamp())).first()
    assert row.n_records == records
    if records:
        assert tuple(row.history[0]) == (1.5, 0, 5, 3, 1000.0, None, None, None)


def test_string_holding_an_object_is_no_record(spark):
    body = json.dumps({"history": [RECORD, json.loads(RECORD), None, 3]})
    sent = spark.createDataFrame([("a", body)], "request_id string, body string")
    row = parse_requests(sent.withColumn("received_at", F.current_timestamp())).first()
    assert [r is None for r in row.history] == [True, False, True, True]


def test_every_short_store_is_reported(spark, tmp_path):
    from tillcast.plans.forecasting import short_stores_path, write_request_payloads

    few = spark.range(101).selectExpr(
        "id AS store_id", "date'2022-01-01' AS first_date", "date'2022-01-01' AS last_date", "1 AS n_records",
        "true AS short", "array(named_struct('total_units', 1.0D)) AS history",
    )
    write_request_payloads(few, str(tmp_path / "requests"))
    assert spark.read.parquet(short_stores_path(str(tmp_path / "requests"))).count() == 101
