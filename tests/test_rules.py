"""The classifier and parser against a plain-Python statement of the rules.

Hand-made bodies cover each rule and the odd cases around it; they are made
up for the test.  The landed tables are also compared row by row.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests import python_rules as R
from viewpulse.functions import payload as P
from viewpulse.operators import classify as C

BASE = {
    "view_id": "a1",
    "start_timestamp": "2024-05-01T09:00:05.250000",
    "end_timestamp": "2024-05-01 09:00:35",
    "banner_id": 3,
    "campaign_id": 10,
}


def _with(**changes) -> str:
    body = dict(BASE)
    for k, v in changes.items():
        if v is _ABSENT:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


_ABSENT = object()

# (body, expected reason under the default rules)
CASES = [
    (json.dumps(BASE), None),
    (_with(user_agent="x", placement={"slot": 1}), None),
    (_with(view_id=7), None),
    (_with(view_id=-7), None),
    (_with(view_id=" A1 "), None),
    (_with(end_timestamp="2024-05-01 08:59:00"), None),
    (_with(campaign_id=999999), None),
    (_with(start_timestamp="2024-05-01T09:00:05Z"), None),
    (_with(start_timestamp="2024-05-01T11:00:05.123+02:00"), None),
    (_with(start_timestamp="2024-05-01 09:00:05.1"), None),
    (_with(network_id=None), None),
    (_with(network_id=4), None),
    (_with(banner_id=2**63 - 1), None),
    (_with(campaign_id=2**31 - 1), None),
    (None, "empty_payload"),
    ("", "empty_payload"),
    ("   \t\n", "empty_payload"),
    ("﻿ \r", "empty_payload"),
    ("﻿" + json.dumps(BASE) + "\r", None),
    (json.dumps(BASE)[:-1], "malformed_json"),
    (json.dumps(BASE) + " " + json.dumps(BASE), "malformed_json"),
    (json.dumps(BASE) + "\n" + json.dumps(BASE), "malformed_json"),
    (json.dumps(BASE) + " xx}", "malformed_json"),
    (json.dumps(BASE)[:-1] + ', "other": 1, "other": 2}', None),
    (_with(view_id=10**39 + 7), None),
    (_with(start_timestamp="2024-05-01 09:00:05\n"), "bad_timestamp"),
    (_with(start_timestamp="0000-05-01 09:00:05"), "bad_timestamp"),
    ("null", "malformed_json"),
    ("42", "malformed_json"),
    ("[]", "malformed_json"),
    ("[{}]", "malformed_json"),
    ('"view"', "malformed_json"),
    ("{'view_id': 'a'}", "malformed_json"),
    (json.dumps(BASE) + " trailing", "malformed_json"),
    (_with(campaign_id="10"), "wrong_type"),
    (_with(campaign_id=1.5), "wrong_type"),
    (_with(campaign_id=3000000000), "wrong_type"),
    (_with(campaign_id=[10]), "wrong_type"),
    (_with(network_id="x"), "wrong_type"),
    (_with(banner_id=True), "wrong_type"),
    (_with(banner_id=2**63), "wrong_type"),
    (_with(view_id=1.5), "wrong_type"),
    (_with(view_id=7.0), "wrong_type"),
    (_with(view_id=-100.0), "wrong_type"),
    (_with(view_id=12345678901234567890123), None),
    (_with(campaign_id=7.0), "wrong_type"),
    (_with(view_id={"a": 1}), "wrong_type"),
    (_with(start_timestamp=20240501), "wrong_type"),
    (_with(start_timestamp=None, campaign_id="10"), "wrong_type"),
    ("{}", "missing_field"),
    (_with(banner_id=_ABSENT), "missing_field"),
    (_with(banner_id=None), "missing_field"),
    (_with(View_ID="a", view_id=_ABSENT), "missing_field"),
    (_with(start_timestamp="soon"), "bad_timestamp"),
    (_with(end_timestamp=""), "bad_timestamp"),
    (_with(start_timestamp="2025-02-30 10:00:00"), "bad_timestamp"),
    (_with(start_timestamp="2025-03-03 24:00:00"), "bad_timestamp"),
    (_with(start_timestamp="03/03/2025 10:00"), "bad_timestamp"),
    (_with(start_timestamp="2025-03-03 10:00"), "bad_timestamp"),
    (_with(start_timestamp="2025-03-03T10:00:00.1234567"), "bad_timestamp"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(CASES)], "id int, value string")
    rows = C.classify(df, "value").orderBy("id").collect()
    return rows


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(classified, i):
    body, expected = CASES[i]
    assert R.reason(body) == expected, "the plain statement of the rules agrees with the table"
    assert classified[i].reject_reason == expected, body


@pytest.mark.parametrize("i", range(len(CASES)))
def test_typed_fields(classified, i):
    body, _ = CASES[i]
    expected = R.typed(body)
    if expected is None:
        return
    got = {f: getattr(classified[i], f) for f in R.FIELDS}
    assert got == expected


def test_strict_preset_requires_network(spark):
    df = spark.createDataFrame([(json.dumps(BASE),), (_with(network_id=3),), (_with(campaign_id="x"),)], "value string")
    rows = C.classify(df, "value", P.STRICT_REQUIRED).collect()
    assert [r.reject_reason for r in rows] == ["missing_field", None, "wrong_type"]


def test_binary_bodies(spark):
    bodies = [
        (bytearray(json.dumps(BASE).encode()), None),
        (bytearray(b'{"view_id": "caf\xe9"}'), "malformed_json"),
        (None, "empty_payload"),
        (bytearray(b""), "empty_payload"),
    ]
    df = spark.createDataFrame([(b,) for b, _ in bodies], "value binary")
    rows = C.classify(df, "value").collect()
    assert [r.reject_reason for r in rows] == [e for _, e in bodies]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", ["view_messages", "view_log_lines"])
def test_landed_tables_match_plain_rules(spark, data_dir, scale, table):
    df = spark.read.parquet(f"{data_dir}/{scale}/{table}.parquet")
    rows = C.classify(df, "value").select("value", "reject_reason", *C.TYPED_VIEW_COLUMNS).collect()
    for r in rows:
        assert r.reject_reason == R.reason(r.value), r.value
        typed = R.typed(r.value)
        if typed is not None:
            assert {f: getattr(r, f) for f in R.FIELDS} == typed


def test_duration_floors_each_end(spark):
    df = spark.createDataFrame(
        [("2024-01-01T00:00:00.9Z", "2024-01-01T00:00:01.1Z"), ("2024-01-01T00:00:01.1Z", "2024-01-01T00:00:01.9Z")],
        "s string, e string",
    )
    out = df.select(P.view_duration(P.timestamp_instant(df.s), P.timestamp_instant(df.e)).alias("d")).collect()
    assert [r.d for r in out] == [1.0, 0.0]


def test_labels_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("2025-03-03T23:59:30Z",)], "s string").select(P.timestamp_instant(F.col("s")).alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(P.utc_minute_label(F.col("t")).alias("m"), P.utc_iso_micros(F.col("t")).alias("iso")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.m == "2025-03-03-23-59"
    assert row.iso == "2025-03-03T23:59:30.000000"


def test_iso_and_labels_across_the_epoch(spark):
    texts = ["1969-12-31T23:59:59.999999Z", "1970-01-01T00:00:00Z", "2025-03-03T09:05:07.000001+02:00", "9999-12-31T23:59:59.5Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(P.timestamp_instant(F.col("s")).alias("t"))
    rows = df.select(P.utc_iso_micros(F.col("t")).alias("iso"), P.utc_minute_label(F.col("t")).alias("m")).collect()
    assert [r.iso for r in rows] == [
        "1969-12-31T23:59:59.999999",
        "1970-01-01T00:00:00.000000",
        "2025-03-03T07:05:07.000001",
        "9999-12-31T23:59:59.500000",
    ]
    assert [r.m for r in rows] == ["1969-12-31-23-59", "1970-01-01-00-00", "2025-03-03-07-05", "9999-12-31-23-59"]


def test_bodies_are_parsed_once(spark):
    bodies = spark.createDataFrame([("{}",)], "value string")
    plan = C.valid(C.classify(bodies)).select(*C.TYPED_VIEW_COLUMNS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 2
    assert plan.count("parse_json") <= 2
