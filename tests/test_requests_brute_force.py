"""Request validation against a plain-Python reading of the same rules, over a whole table."""

import json
import math
import re

import duckdb

from gapwise.operators import requests as rq

DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _field(rec, name):
    """(value, failure) of one field by the documented rules."""
    if name not in rec:
        return None, f"{name}:missing"
    v = rec[name]
    if v is None:
        return None, f"{name}:null"
    if name in rq.TEXT_FIELDS:
        return (v, None) if isinstance(v, str) else (None, f"{name}:type")
    if name in rq.NUMBER_FIELDS:
        if isinstance(v, bool):
            return None, f"{name}:type"
        if isinstance(v, (int, float)):
            return float(v), None
        if isinstance(v, str) and DECIMAL.match(v):
            return float(v.strip()), None
        return None, f"{name}:type"
    if isinstance(v, bool):
        return int(v), None
    if isinstance(v, int) and -(2**31) <= v < 2**31:
        return v, None
    if isinstance(v, float) and math.isfinite(v) and v == int(v):
        return int(v), None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) and -(2**31) <= int(v) < 2**31:
        return int(v), None
    return None, f"{name}:type"


def _judge(payload):
    """(reason, records) where records is a list of (values, failures)."""
    if payload is None:
        return "null_payload", []
    try:
        body = json.loads(payload)
    except ValueError:
        return "malformed_json", []
    if not isinstance(body, dict) or "input" not in body:
        return "missing_input", []
    records = body["input"]
    if not isinstance(records, list):
        return "input_not_list", []
    if not records:
        return "empty_input", []
    judged = []
    for rec in records:
        rec = rec if isinstance(rec, dict) else {}
        pairs = [_field(rec, f) for f in rq.REQUEST_FIELDS]
        judged.append(([p[0] for p in pairs], sorted(p[1] for p in pairs if p[1])))
    reason = "invalid_record" if any(f for _, f in judged) else None
    return reason, judged


def test_whole_table_matches_plain_python(spark, data_root):
    folder = f"{data_root}/odd"
    requests = spark.read.parquet(f"{folder}/price_requests.parquet")
    rows = duckdb.connect().execute(
        f"SELECT request_id, payload FROM '{folder}/price_requests.parquet'"
    ).fetchall()

    expected_rejects = {}
    expected_records = {}
    for request_id, payload in rows:
        reason, judged = _judge(payload)
        if reason:
            n_bad = sum(1 for _, f in judged if f) if reason == "invalid_record" else 0
            expected_rejects.setdefault(request_id, []).append((reason, n_bad))
        for pos, (values, failures) in enumerate(judged):
            expected_records.setdefault((request_id, pos), []).append((tuple(values), tuple(failures)))

    got_rejects = {}
    for r in rq.rejected_requests(requests).collect():
        got_rejects.setdefault(r["request_id"], []).append((r["reason"], r["n_invalid_records"]))
    assert {k: sorted(v) for k, v in got_rejects.items()} == {k: sorted(v) for k, v in expected_rejects.items()}

    got_records = {}
    parsed = rq.parse_requests(requests).collect()
    checks = {(r["request_id"], r["received_at"], r["pos"]): r for r in rq.validate_requests(requests).collect()}
    for r in parsed:
        failures = tuple(checks[(r["request_id"], r["received_at"], r["pos"])]["reasons"])
        values = tuple(r[f] for f in rq.REQUEST_FIELDS)
        got_records.setdefault((r["request_id"], r["pos"]), []).append((values, failures))
    assert set(got_records) == set(expected_records)
    for key, want in expected_records.items():
        assert sorted(got_records[key], key=repr) == sorted(want, key=repr), key
