"""Request validation cases, scoring laws and the append-once prediction log."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox.operators import validation
from farebox.plans import catalog, jobs
from farebox.sources import prediction_log
from farebox.sources.layouts import RAW_REQUEST_SCHEMA
from farebox.workspace import run_folder, table_path

# A complete request, made up for the tests.
VALID = {"trip_distance": 2.75, "RatecodeID": 2, "fare_amount": 13.4, "tip_amount": 2.1, "tolls_amount": 6.5,
         "total_amount": 24.3, "Airport_fee": 1.75, "pickup_hour": 21, "month": 5, "payment_type": 2}


def body(**changes):
    d = dict(VALID)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Made-up bodies covering the acceptance rules: (body, expected valid, expected problems).
CASES = [
    (body(), True, set()),
    (body(extra_note="x" * 50), True, set()),
    (body(trip_distance="2.75"), True, set()),
    (body(pickup_hour=2.0), True, set()),
    (body(month=" 7 "), True, set()),
    (body(trip_distance=-3, pickup_hour=99), True, set()),
    (body(pickup_hour=1.5), False, {("pickup_hour", "invalid")}),
    (body(pickup_hour="2.0000000000000000000001"), False, {("pickup_hour", "invalid")}),
    (body(month="1e1"), True, set()),
    (body(payment_type="99999999999999999999"), False, {("payment_type", "invalid")}),
    (body(pickup_hour=None), False, {("pickup_hour", "missing")}),
    (body(payment_type=KeyError), False, {("payment_type", "missing")}),
    (body(payment_type="abc"), False, {("payment_type", "invalid")}),
    (body(payment_type=""), False, {("payment_type", "invalid")}),
    (body(trip_distance="NaN"), False, {("trip_distance", "non_finite")}),
    (body(fare_amount="1d"), False, {("fare_amount", "invalid")}),
    (body().replace('"tolls_amount": 6.5', '"tolls_amount": -Infinity'), False, {("tolls_amount", "non_finite")}),
    (body().replace('"Airport_fee"', '"airport_fee"'), False, {("Airport_fee", "missing")}),
    (body().replace("}", ', "month": 3}'), True, set()),
    (json.dumps({"trip_distance": 4.2, "pickup_hour": 19, "note": "made up"}), False,
     {(f, "missing") for f in VALID if f not in ("trip_distance", "pickup_hour")}),
    ('{"trip_distance": 1', False, {("body", "unparsable")}),
    ("[1, 2]", False, {("body", "unparsable")}),
    ("null", False, {("body", "unparsable")}),
    ("", False, {("body", "unparsable")}),
    (None, False, {("body", "unparsable")}),
    ("\n\t", False, {("body", "unparsable")}),
    (body() + " thanks", False, {("body", "unparsable")}),
    (body() + body(), False, {("body", "unparsable")}),
    (body() + "] x", False, {("body", "unparsable")}),
    (body().replace('"', "'"), False, {("body", "unparsable")}),
    ("\n " + body(month="\t7", fare_amount="\n7.5\n") + "\n", True, set()),
    (body(month=1e-20), False, {("month", "invalid")}),
    (body() + "] {}", False, {("body", "unparsable")}),
    (body() + "]}", False, {("body", "unparsable")}),
    (body() + ', "more": {}', False, {("body", "unparsable")}),
    (body().replace('"RatecodeID": 2', '"RatecodeID": 1e-400'), False, {("RatecodeID", "invalid")}),
    (body().replace('"RatecodeID": 2', '"RatecodeID": 7.00000000000000000001e0'), False, {("RatecodeID", "invalid")}),
    (body().replace('"RatecodeID": 2', '"RatecodeID": 20.0e-1'), True, set()),
    (body().replace('"RatecodeID": 2', '"RatecodeID": 0.0e-999999999999'), True, set()),
    (body(month="1.2e1"), True, set()),
    (body(note='he said \\ ": 5" and, 7.5e3', more=[1, {"2": -3}]), True, set()),
    (body().replace("{", '{"note": 1.2.3, '), False, {("body", "unparsable")}),
    (body().replace("{", "{12: 3, "), False, {("body", "unparsable")}),
    (body().replace("{", '{"note": "\u0001\u0001", '), False, {("body", "unparsable")}),
]


@pytest.fixture(scope="module")
def cases_frame(spark):
    rows = [(i, datetime(2025, 7, 1, 12, 0, i), "user", b) for i, (b, *_) in enumerate(CASES)]
    return spark.createDataFrame(rows, RAW_REQUEST_SCHEMA)


def test_validation_cases(cases_frame):
    checked = {r.request_id: r for r in validation.checked_requests(cases_frame).collect()}
    for i, (_, valid, problems) in enumerate(CASES):
        r = checked[i]
        assert r.valid == valid, CASES[i][0]
        assert {(p.field, p.problem) for p in r._problems} == problems, CASES[i][0]


def test_valid_rows_carry_typed_values(cases_frame):
    rows = {r.request_id: r for r in validation.validate_requests(cases_frame).collect()}
    assert rows[3].pickup_hour == 2 and rows[4].month == 7 and rows[2].trip_distance == 2.75
    assert rows[18].month == 3 and rows[8].month == 10
    assert rows[6].errors == "pickup_hour: invalid" and rows[6].trip_distance is None
    assert rows[0].errors is None


def test_error_summary_counts(cases_frame):
    summary = {(r.field, r.problem): r.requests for r in validation.error_summary(cases_frame).collect()}
    assert summary[("body", "unparsable")] == 16
    assert summary[("pickup_hour", "missing")] == 1


def test_scoring_ignores_non_feature_fields(spark, sf, cases_frame):
    _, model_path = catalog.trained_forest(spark, sf, "test_scoring")
    model = jobs.load_model(model_path)
    scored = {r.request_id: r.duration_log for r in validation.score_requests(model, cases_frame).collect()}
    assert set(scored) == {i for i, c in enumerate(CASES) if c[1]}
    assert scored[0] == scored[1] == scored[2] == scored[3] == scored[4]


def test_log_appends_each_request_once(spark, sf):
    _, model_path = catalog.trained_forest(spark, sf, "test_log")
    out = run_folder(spark, "test_log")
    args = (spark, table_path(sf, "trip_requests"), model_path, [table_path(sf, "prediction_history")],
            f"{out}/log", "rf-test")
    first = jobs.log_new_predictions(*args)
    ids = [r.request_id for r in first.select("request_id").collect()]
    assert len(ids) == len(set(ids)) > 0
    history_ids = {r.request_id for r in spark.read.parquet(table_path(sf, "prediction_history"))
                   .select("request_id").distinct().collect()}
    assert not history_ids & set(ids)
    assert jobs.log_new_predictions(*args).count() == 0


def test_compact_keeps_latest_scoring(spark, sf):
    compacted = catalog.prediction_history_compact(spark, sf)
    hist = catalog.history(spark, sf)
    assert compacted.count() == hist.select("request_id").distinct().count()
    latest = hist.groupBy("request_id").agg(F.max("scored_at").alias("latest"))
    joined = compacted.join(latest, "request_id")
    assert joined.where(F.col("scored_at") != F.col("latest")).count() == 0


def test_history_read_includes_appends(spark, sf):
    out = run_folder(spark, "test_history")
    prediction_log.create_log(spark, f"{out}/log")
    assert prediction_log.read_history(spark, [], f"{out}/log").count() == 0


@pytest.mark.parametrize("sent_bytes", ["10MB", "-1"])
def test_not_yet_logged_whether_ids_are_sent_or_shuffled(spark, sent_bytes):
    candidates = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "request_id BIGINT, x STRING")
    history = spark.createDataFrame([(2,), (2,), (5,), (None,)], "request_id BIGINT")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, sent_bytes)
    try:
        rows = prediction_log.not_yet_logged(candidates, history).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.x for r in rows) == ["a", "c", "d"]


def test_account_summary_matches_brute_force(spark, odd):
    raw = spark.read.parquet(table_path(odd, "trip_requests"))
    checked = validation.checked_requests(raw).select("api_user", "request_id", "valid").collect()
    expected = {}
    for r in checked:
        e = expected.setdefault(r.api_user, {"requests": 0, "rejected": 0, "ids": set()})
        e["requests"] += 1
        e["rejected"] += 0 if r.valid else 1
        e["ids"].add(r.request_id)
    got = {r.api_user: r for r in catalog.request_summary_by_account(spark, odd).collect()}
    assert set(got) == set(expected)
    for user, e in expected.items():
        g = got[user]
        assert (g.requests, g.rejected, g.distinct_request_ids) == (e["requests"], e["rejected"], len(e["ids"]))
        assert g.repeated_calls == e["requests"] - len(e["ids"])
        assert g.rejected_share == pytest.approx(e["rejected"] / e["requests"])


def test_stream_error_summary_equals_batch(spark, sf):
    streamed = sorted(map(tuple, catalog.stream_request_error_summary(spark, sf).collect()))
    batch = sorted(map(tuple, catalog.request_error_summary(spark, sf).collect()))
    assert streamed == batch


def test_records_go_through_the_same_rules(spark, tiny_model):
    records = [dict(VALID), dict(VALID, payment_type=None), dict(VALID, trip_distance=float("nan"))]
    frame = validation.requests_from_records(spark, records)
    checked = {r.request_id: r.valid for r in validation.checked_requests(frame).collect()}
    assert checked == {1: True, 2: False, 3: False}
    scored = validation.score_requests(tiny_model, frame).collect()
    assert len(scored) == 1 and scored[0].duration_log > 0


@pytest.fixture(scope="module")
def tiny_model(spark, data_root):
    _, model_path = catalog.trained_forest(spark, f"{data_root}/sf0.001", "test_records")
    return jobs.load_model(model_path)
