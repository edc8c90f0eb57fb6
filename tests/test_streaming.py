"""Streaming behaviour on small hand-made landing folders.

Each step lands one JSON-line file and reruns the file stream with an
``availableNow`` trigger on the same checkpoint, so every run is a restart.
The views below are made up for the test.
"""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from viewpulse.sinks.report_store import read_report


def _view(i: int, start: str, campaign: int = 10) -> str:
    return json.dumps(
        {
            "view_id": f"v{i}",
            "start_timestamp": f"2024-05-01 {start}",
            "end_timestamp": f"2024-05-01 {start}",
            "banner_id": 1,
            "campaign_id": campaign,
        }
    )


def _land(landing: str, seq: int, starts: list[str]) -> None:
    os.makedirs(landing, exist_ok=True)
    path = os.path.join(landing, f"views-{seq:03d}.jsonl")
    with open(path, "w") as f:
        for i, s in enumerate(starts):
            f.write(_view(seq * 100 + i, s) + "\n")
    t = 1_700_000_000 + seq * 10
    os.utime(path, (t, t))


def _counts(spark, out: str) -> dict[str, int]:
    path = f"{out}/report"
    if not os.path.exists(path):
        return {}
    rows = read_report(spark, path).collect()
    return {r.minute_timestamp.strftime("%H:%M"): r.total_count for r in rows}


STEPS = [
    ["09:00:05", "09:00:50", "09:01:09"],
    ["09:00:20", "09:01:10"],
    ["09:00:30", "09:01:20"],
    ["09:10:00"],
]


def test_topic_source_and_sink_options(spark):
    from unittest.mock import MagicMock

    from viewpulse.sinks.report_store import publish_kafka
    from viewpulse.sources.landed import kafka_view_stream

    def options(calls):
        return {c.args[0]: c.args[1] for c in calls.mock_calls if c[0].endswith("option")}

    session, messages = MagicMock(), MagicMock()
    kafka_view_stream(session, "broker:9092", "views", min_partitions=64)
    session.readStream.format.assert_called_once_with("kafka")
    assert options(session) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "views", "startingOffsets": "earliest", "minPartitions": "64",
    }
    publish_kafka(messages, "broker:9092", "views")
    assert options(messages) == {"kafka.bootstrap.servers": "broker:9092", "topic": "views"}
