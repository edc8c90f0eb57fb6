"""Views sent again on the stream. All views are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from viewpulse.sources.landed import MESSAGE_SCHEMA, parquet_stream
from viewpulse.streaming.sent_once import run_sent_once

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


def test_repeats_are_dropped_across_restarts_until_forgotten(spark, scratch):
    def land(messages: list[tuple[str, int]]) -> None:
        body = {"start_timestamp": "2025-03-02 23:00:00", "end_timestamp": "2025-03-02 23:01:00", "banner_id": 1, "campaign_id": 5}
        rows = [(0, i, None, json.dumps({"view_id": view, **body}).encode(), T0 + timedelta(minutes=at)) for i, (view, at) in enumerate(messages)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/landing")

    seen = []
    for messages in ([("a", 0), ("a", 1), ("b", 1)], [("a", 30), ("c", 31)], [("d", 300)], [("a", 301), ("d", 302)]):
        land(messages)
        path = run_sent_once(parquet_stream(spark, f"{scratch}/landing", MESSAGE_SCHEMA), scratch, {"availableNow": True})
        seen.append("".join(sorted(r.view_id for r in spark.read.parquet(path).select("view_id").collect())))
    assert seen == ["ab", "abc", "abcd", "aabcd"]
