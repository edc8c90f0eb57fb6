"""Topic jobs without a DuckDB statement, checked against plain Python over the same rows."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow.parquet as pq

from tests import python_rules as R
from viewpulse.plans import feed_quality, view_reports


def _messages(data_dir: str, scale: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{scale}/view_messages.parquet").to_pylist()


def _decode(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def _key(r):
    return (r["topic_partition"], r["topic_offset"])


def test_payload_decode_replaces_invalid_bytes(spark, data_dir):
    rows = feed_quality.payload_decode(spark, f"{data_dir}/odd").collect()
    want = sorted((_key(m), _decode(m["msg_key"]), _decode(m["value"])) for m in _messages(data_dir, "odd"))
    got = sorted(((r.topic_partition, r.topic_offset), r.msg_key, r.value) for r in rows)
    assert got == want


def test_unparseable_payloads(spark, data_dir):
    rows = feed_quality.unparseable_payloads(spark, f"{data_dir}/odd").collect()
    want = sorted(
        (_key(m), _decode(m["value"]))
        for m in _messages(data_dir, "odd")
        if R.reason(m["value"]) in ("empty_payload", "malformed_json")
    )
    assert sorted(((r.topic_partition, r.topic_offset), r.value) for r in rows) == want


def test_offset_range_replay(spark, data_dir):
    since = datetime(2025, 3, 4)
    msgs = _messages(data_dir, "odd")
    starts = {}
    for m in msgs:
        if m["broker_time"].replace(tzinfo=None) >= since:
            p = m["topic_partition"]
            starts[p] = min(starts.get(p, m["topic_offset"]), m["topic_offset"])
    want = sorted(
        (_key(m), _decode(m["value"]))
        for m in msgs
        if m["topic_partition"] in starts and m["topic_offset"] >= starts[m["topic_partition"]]
    )
    rows = feed_quality.offset_range_replay(spark, f"{data_dir}/odd").collect()
    assert sorted(((r.topic_partition, r.topic_offset), r.value) for r in rows) == want


def test_keyed_messages_parse_back(spark, data_dir):
    rows = view_reports.keyed_view_messages(spark, f"{data_dir}/odd").collect()
    valid = [m for m in _messages(data_dir, "odd") if R.reason(m["value"]) is None]
    assert len(rows) == len(valid)
    for r in rows:
        body = json.loads(r.value)
        assert r.msg_key == body["view_id"]
        assert len(body["start_timestamp"]) == 26 and body["start_timestamp"][10] == "T"
        assert isinstance(body["banner_id"], int) and isinstance(body["campaign_id"], int)
