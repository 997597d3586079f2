"""Pricing requests: payload checks, field coercion, quarantine reasons and answers."""

import datetime as dt
import json

import pytest

from gapwise.operators import requests as rq

SCHEMA = "request_id bigint, channel string, sent_at timestamp, received_at timestamp, payload string"

# A car made up for the tests, as are all payloads here.
GOOD = {
    "model_key": "Corvane", "mileage": 52300, "engine_power": 125, "fuel": "petrol", "paint_color": "green",
    "car_type": "estate", "private_parking_available": 0, "has_gps": 1, "has_air_conditioning": 1,
    "automatic_car": 1, "has_connect": 0, "has_speed_regulator": 1, "winter_tires": 0,
}


def _with(**changes):
    rec = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            rec.pop(k)
        else:
            rec[k] = v
    return rec


def _requests(spark, payloads):
    t = dt.datetime(2026, 1, 1)
    rows = [(i, "dashboard", t, t + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMA)


def _payload(*records):
    return json.dumps({"input": list(records)})


def test_field_coercion_and_reasons(spark):
    cases = [
        _payload(GOOD),
        _payload(_with(model_key=...)),  # the documented sample omits model_key
        _payload(_with(mileage="1.5", has_gps=True, extra_key="x", fuel="hydrogen")),
        _payload(_with(mileage="about 94k")),
        _payload(_with(fuel=None)),
        _payload(_with(paint_color={"name": "white"})),
        _payload(_with(has_gps=1.5)),
        _payload(_with(engine_power=[1])),
    ]
    got = {r["request_id"]: r for r in rq.validate_requests(_requests(spark, cases)).collect()}
    assert got[0]["record_valid"] and got[0]["reasons"] == []
    assert got[1]["reasons"] == ["model_key:missing"]
    assert got[2]["record_valid"]
    assert got[3]["reasons"] == ["mileage:type"]
    assert got[4]["reasons"] == ["fuel:null"]
    assert got[5]["reasons"] == ["paint_color:type"]
    assert got[6]["reasons"] == ["has_gps:type"]
    assert got[7]["reasons"] == ["engine_power:type"]
    parsed = {r["request_id"]: r for r in rq.parse_requests(_requests(spark, cases)).collect()}
    assert parsed[2]["mileage"] == 1.5 and parsed[2]["has_gps"] == 1 and parsed[2]["fuel"] == "hydrogen"
    assert parsed[3]["mileage"] is None


def test_model_key_can_be_optional(spark):
    df = _requests(spark, [_payload(_with(model_key=...))])
    assert rq.validate_requests(df, require_model_key=False).first()["record_valid"]


def test_rejection_reasons_in_order(spark):
    payloads = [
        None,
        '{"input": [{"model_key": "Tal',  # truncated on purpose
        '{"records": []}',
        '{"input": {"model_key": "x"}}',
        '{"input": []}',
        _payload(GOOD, _with(fuel=None), _with(mileage="abc")),
        _payload(GOOD),
        json.dumps({"input": [GOOD], "client": "v2"}, indent=2),
    ]
    got = {r["request_id"]: r for r in rq.rejected_requests(_requests(spark, payloads)).collect()}
    assert {k: v["reason"] for k, v in got.items()} == {
        0: "null_payload",
        1: "malformed_json",
        2: "missing_input",
        3: "input_not_list",
        4: "empty_input",
        5: "invalid_record",
    }
    assert got[5]["n_invalid_records"] == 2 and got[0]["n_invalid_records"] == 0


def test_request_valid_needs_every_record(spark):
    df = _requests(spark, [_payload(GOOD, _with(winter_tires=None))])
    rows = sorted(rq.validate_requests(df).collect(), key=lambda r: r["pos"])
    assert [r["record_valid"] for r in rows] == [True, False]
    assert {r["request_valid"] for r in rows} == {False}


def test_built_payloads_round_trip(spark):
    cars = spark.createDataFrame(
        [(1, "Brisa", 1000, 90, "diesel", "red", "van", True, False, True, False, True, False, True, 50),
         (2, "Istra", None, 90, "petrol", "red", "van", True, False, True, False, True, False, None, 60)],
        "car_id bigint, model_key string, mileage bigint, engine_power bigint, fuel string, paint_color string, "
        "car_type string, private_parking_available boolean, has_gps boolean, has_air_conditioning boolean, "
        "automatic_car boolean, has_connect boolean, has_speed_regulator boolean, winter_tires boolean, "
        "rental_price_per_day bigint",
    )
    built = {r["car_id"]: json.loads(r["payload"]) for r in rq.build_requests(cars).collect()}
    record = built[1]["input"][0]
    assert record["mileage"] == 1000.0 and record["has_gps"] == 0 and record["private_parking_available"] == 1
    assert built[2]["input"][0]["mileage"] is None
    reqs = _requests(spark, [json.dumps(built[1]), json.dumps(built[2])])
    valid = {r["request_id"]: r for r in rq.validate_requests(reqs).collect()}
    assert valid[0]["record_valid"]
    assert valid[1]["reasons"] == ["mileage:null", "winter_tires:null"]


def test_feature_domain_flags(spark):
    cars = spark.createDataFrame(
        [(1, 600000, 30, "diesel", "black", "van"), (2, 10, 100, "Diesel", "white", "suv"),
         (3, None, 100, "lpg", "other", "coupe")],
        "car_id bigint, mileage bigint, engine_power bigint, fuel string, paint_color string, car_type string",
    )
    got = {r["car_id"]: r for r in rq.check_feature_domains(cars).collect()}
    assert not got[1]["mileage_ok"] and not got[1]["power_ok"] and got[1]["fuel_ok"]
    assert not got[2]["fuel_ok"] and got[2]["mileage_ok"] and not got[2]["all_ok"]
    assert not got[3]["mileage_ok"] and got[3]["type_ok"]


@pytest.mark.parametrize("text,ok", [("93947.5", True), (" 12 ", True), ("1e3", True), ("12k", False), ("", False)])
def test_numeric_text(spark, text, ok):
    df = _requests(spark, [_payload(_with(mileage=text))])
    assert rq.validate_requests(df).first()["record_valid"] is ok


@pytest.mark.parametrize(
    "text,value", [("1", 1), ("0", 0), (" 1 ", 1), ("-2", -2), ("1.5", None), ("yes", None), ("", None), ("99999999999", None)]
)
def test_flags_as_text(spark, text, value):
    df = _requests(spark, [_payload(_with(has_gps=text))])
    assert rq.parse_requests(df).first()["has_gps"] == value
    checked = rq.validate_requests(df).first()
    assert checked["reasons"] == ([] if value is not None else ["has_gps:type"])
    assert checked["record_valid"] is (value is not None)


def test_only_one_whole_json_document_is_valid(spark):
    record = json.dumps(GOOD)
    good = f'{{"input": [{record}]}}'
    payloads = [
        f"{good} xx", f"{good}{good}", f"{good}, {good}", f"{good}] xx", f"{good}, 1] xx", "", " ", "null", "[1]", f" {good}\n",
        f'{{"input": [], "input": [{record}]}}', f'{{"input": [{record[:-1]}, "fuel": "diesel"}}]}}',
    ]
    got = {r["request_id"]: r["reason"] for r in rq.rejected_requests(_requests(spark, payloads)).collect()}
    assert got == {i: "malformed_json" for i in range(7)} | {7: "missing_input", 8: "missing_input"}
    last = rq.parse_requests(_requests(spark, payloads)).where("request_id = 11").first()
    assert last["fuel"] == "diesel"


def test_latency_of_many_channels(spark):
    sent = dt.datetime(2026, 1, 1)
    rows = [(i, f"c{i % 1001}", sent, sent + dt.timedelta(seconds=i // 1001), "") for i in range(3003)]
    found = rq.request_latency_profile(spark.createDataFrame(rows, SCHEMA), late_after_seconds=1).collect()
    assert len(found) == 1001
    assert {(r["n_requests"], r["n_late"], r["p50_lag_sec"], r["max_lag_sec"]) for r in found} == {(3, 1, 1.0, 2.0)}
