"""Reports, joins, lateness and sinks on small hand-made inputs.

All views and campaigns below are made up for the test.
"""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import audit as A
from viewpulse.operators import classify as C
from viewpulse.operators.enrich import enrich, join_campaigns
from viewpulse.operators import lateness
from viewpulse.operators.lateness import earlier_max, file_watermarks, ordinal, time_bucket
from viewpulse.operators.report import window_report, with_partition_keys
from viewpulse.sinks import report_store as S

GOLDEN = [
    '{"view_id":"v1", "start_timestamp":"2023-10-08 12:00:00", "end_timestamp":"2023-10-08 12:01:00", "banner_id":100, "campaign_id":1, "network_id":1}',
    '{"view_id":"v2", "start_timestamp":"2023-10-08 12:00:00", "end_timestamp":"2023-10-08 12:00:40", "banner_id":101, "campaign_id":1, "network_id":1}',
    '{"view_id":"v1", "start_timestamp":"2023-10-08 12:01:00", "end_timestamp":"2023-10-08 12:01:30", "banner_id":102, "campaign_id":2, "network_id":1}',
    '{"view_id":"v1", "start_timestamp":"2023-10-08 12:01:00", "end_timestamp":"2023-10-08 12:01:30", "banner_id":102, "campaign_id":2, "network_id":1}',
]


def _views(spark, bodies):
    raw = spark.createDataFrame([(b,) for b in bodies], "value string")
    return C.valid(C.classify(raw, "value")).select(*C.TYPED_VIEW_COLUMNS)


def test_golden_report(spark):
    campaigns = spark.createDataFrame([(1, "Campaign1", 1), (2, "Campaign2", 1)], "campaign_id int, campaign_name string, network_id int")
    rows = window_report(enrich(_views(spark, GOLDEN), campaigns)).collect()
    got = {(r.campaign_id, r.network_id, r.minute_timestamp, r.avg_duration, r.total_count) for r in rows}
    assert got == {
        (1, 1, datetime(2023, 10, 8, 12, 0), 50.0, 2),
        (2, 1, datetime(2023, 10, 8, 12, 1), 30.0, 2),
    }


def test_join_rules(spark):
    views = _views(
        spark,
        [
            json.dumps({"view_id": "a", "start_timestamp": "2024-01-01 00:00:00", "end_timestamp": "2024-01-01 00:00:05", "banner_id": 1, "campaign_id": c, "network_id": 9})
            for c in (1, 2, 3)
        ],
    )
    campaigns = spark.createDataFrame(
        [(10, 1, "x"), (11, 2, "y"), (12, 2, "y again"), (None, None, "no id")],
        "network_id int, campaign_id int, campaign_name string",
    )
    by_campaign = join_campaigns(views, campaigns).select("campaign_id", "network_id").collect()
    assert sorted(by_campaign) == sorted([(1, 10), (2, 11), (2, 12)])
    by_event = join_campaigns(views, campaigns, "event").select("campaign_id", "network_id").collect()
    assert sorted(by_event) == sorted([(1, 9), (2, 9), (2, 9)])
    unknown = A.unknown_campaigns(views, campaigns).collect()
    assert [(r.campaign_id, r.views) for r in unknown] == [(3, 1)]


def test_report_totals_equal_joined_rows(spark, data_dir):
    from viewpulse.plans import common

    folder = f"{data_dir}/odd"
    enriched = enrich(common.parsed_messages(spark, folder), common.campaigns(spark, folder))
    report = window_report(enriched)
    assert report.agg(F.sum("total_count")).first()[0] == enriched.count()


@pytest.mark.parametrize("group", [1024, 2])
def test_earlier_max_matches_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(lateness, "_BUCKETS_PER_GROUP", group)
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        t = rnd.randint(0, 50)
        p = rnd.randint(0, 2)
        v = rnd.choice([None, rnd.randint(0, 1000)])
        rows.append((t, p, i, v))
    rows += rows[:40]  # exact repeats are peers, never earlier than each other
    df = spark.createDataFrame(rows, "t long, p int, o long, v long").withColumn("b", (F.col("t") / 7).cast("long"))
    got = {(r.t, r.p, r.o, r.v, r.m) for r in earlier_max(df, "v", ["t", "p", "o"], "b", "m").collect()}
    want = set()
    for t, p, o, v in rows:
        earlier = [x[3] for x in rows if (x[0], x[1], x[2]) < (t, p, o) and x[3] is not None]
        want.add((t, p, o, v, max(earlier) if earlier else None))
    assert got == want


@pytest.mark.parametrize("group", [1024, 3])
def test_ordinal_numbers_rows_in_order(spark, monkeypatch, group):
    monkeypatch.setattr(lateness, "_BUCKETS_PER_GROUP", group)
    rnd = random.Random(3)
    keys = sorted({(rnd.randint(0, 40), rnd.randint(0, 1000)) for _ in range(200)})
    df = spark.createDataFrame(keys, "t long, k long").withColumn("b", (F.col("t") / 4).cast("long"))
    got = sorted((r.t, r.k, r.n) for r in ordinal(df, ["t", "k"], "b", "n").collect())
    assert got == [(t, k, i + 1) for i, (t, k) in enumerate(keys)]


def test_file_watermarks(spark):
    base = datetime(2024, 1, 1)
    lines = spark.createDataFrame(
        [
            ("f1", base, None, base + timedelta(minutes=5)),
            ("f2", base + timedelta(seconds=1), None, base + timedelta(minutes=1)),
            ("f3", base + timedelta(seconds=2), "bad_timestamp", None),
            ("f3", base + timedelta(seconds=2), None, base + timedelta(minutes=9)),
        ],
        "file_name string, file_time timestamp, reject_reason string, start_timestamp timestamp",
    )
    marks = {r.file_name: r for r in file_watermarks(lines, 10).collect()}
    assert marks["f1"].file_seq == 1 and marks["f1"].watermark_before is None
    assert marks["f2"].watermark_before == base + timedelta(minutes=4, seconds=50)
    assert marks["f2"].watermark == base + timedelta(minutes=4, seconds=50)
    assert marks["f3"].watermark == base + timedelta(minutes=8, seconds=50)
    assert marks["f3"].lines == 1


def test_time_bucket_orders_with_time(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 59),), (datetime(2024, 1, 1, 0, 1, 0),)], "t timestamp")
    b = [r.b for r in df.select(time_bucket(F.col("t"), 60).alias("b")).collect()]
    assert b[0] + 1 == b[1]


def test_duplicate_view_ids(spark):
    views = spark.createDataFrame(
        [("a", 0, 1, datetime(2024, 1, 1)), ("a", 0, 1, datetime(2024, 1, 1)), ("a", 1, 5, datetime(2024, 1, 2)), ("b", 0, 2, datetime(2024, 1, 1))],
        "view_id string, topic_partition int, topic_offset long, start_timestamp timestamp",
    )
    rows = A.duplicate_view_ids(views).collect()
    assert [(r.view_id, r.rows, r.offsets, r.starts) for r in rows] == [("a", 3, 2, 2)]


def test_report_folder_round_trip_slice_and_compaction(spark, scratch):
    report = spark.createDataFrame(
        [
            (1, 3, datetime(2025, 3, 3, 12, 0), 1.0, 1),
            (2, 3, datetime(2025, 3, 3, 17, 59), 2.0, 2),
            (3, 3, datetime(2025, 3, 3, 18, 0), 3.0, 3),
            (4, None, datetime(2025, 3, 3, 12, 5), 4.0, 4),
            (5, 4, datetime(2025, 3, 3, 12, 5), 5.0, 5),
        ],
        "campaign_id int, network_id int, minute_timestamp timestamp, avg_duration double, total_count long",
    )
    path = f"{scratch}/report"
    S.write_report(report, path)
    back = S.read_report(spark, path)
    assert sorted(back.drop("network_id_part", "minute_timestamp_part").collect()) == sorted(report.collect())
    assert {r.minute_timestamp_part for r in back.collect()} >= {"2025-03-03-12-00", "2025-03-03-17-59"}
    assert back.filter(F.col("network_id").isNull()).first().network_id_part is None
    sliced = S.slice_report(spark, path, 3, datetime(2025, 3, 3, 12), datetime(2025, 3, 3, 18)).collect()
    assert sorted(r.campaign_id for r in sliced) == [1, 2]
    # append a second file into the same partitions, then compact
    with_partition_keys(report.limit(2)).write.mode("append").partitionBy(*S.PARTITION_KEYS).parquet(path)
    before = sorted(S.read_report(spark, path).collect())
    S.compact_report(spark, path, f"{scratch}/compacted")
    after = sorted(S.read_report(spark, f"{scratch}/compacted").collect())
    assert before == after == sorted(S.read_report(spark, path).collect())
    for folder, _, files in os.walk(f"{scratch}/compacted"):
        data = [f for f in files if f.endswith(".parquet")]
        if "minute_timestamp_part=" in folder:
            assert len(data) == 1, folder


def test_report_directories_hold_nothing_but_their_file(spark, scratch):
    """A checksum file next to a data file shows Hadoop's writer, which starts processes for each of both."""
    minutes = [(c, n, datetime(2025, 3, 3, 12, m), 1.5, c) for c in range(3) for n in (None, 4) for m in range(5)]
    report = spark.createDataFrame(minutes, "campaign_id int, network_id int, minute_timestamp timestamp, avg_duration double, total_count long")
    S.write_report(report, f"{scratch}/report")
    S.compact_report(spark, f"{scratch}/report", f"{scratch}/compacted")
    for name in ("report", "compacted"):
        held = [files for folder, _, files in os.walk(f"{scratch}/{name}") if "minute_timestamp_part=" in folder]
        assert held == [["report.parquet"]] * 10
    assert sorted(S.read_report(spark, f"{scratch}/report").select(report.columns).collect(), key=str) == sorted(report.collect(), key=str)
    with pytest.raises(FileExistsError):
        S.write_report(report, f"{scratch}/report")


def test_quarantine_replay_forgives_only_missing_fields(spark, scratch):
    from viewpulse.plans.view_reports import replay_quarantine

    view = '{"view_id":"%s","start_timestamp":"2025-03-03 10:00:00","end_timestamp":"2025-03-03 10:00:05","banner_id":1%s}'
    # the second body was not UTF-8 before it was decoded for the quarantine
    rows = [
        (0, 1, view % ("a", ',"campaign_id":5'), "missing_field"),
        (0, 2, view % ("b\ufffd", ',"campaign_id":5'), "malformed_json"),
        (0, 3, view % ("c", ""), "missing_field"),
    ]
    quarantined = spark.createDataFrame(rows, "topic_partition int, topic_offset long, value string, reject_reason string")
    S.write_quarantine(quarantined, f"{scratch}/quarantine")
    replay_quarantine(spark, f"{scratch}/quarantine", f"{scratch}/input", f"{scratch}/remaining")
    assert [r.view_id for r in spark.read.parquet(f"{scratch}/input").collect()] == ["a"]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/remaining").collect()) == rows[1:]


def test_wrong_values_are_listed_as_sent(spark):
    body = '{"view_id":{"b":1,"a":2},"banner_id":7.0,"campaign_id":"10","network_id":true}'
    found = A.wrong_type_fields(A.inspect(spark.createDataFrame([(body,)], "value string")), [])
    assert {r.field: r.json_value for r in found.collect()} == {
        "view_id": '{"b":1,"a":2}', "banner_id": "7.0", "campaign_id": '"10"', "network_id": "true",
    }


def test_audits_parse_the_feed_once_and_shuffle_bodies_at_most_once(spark, data_dir):
    from viewpulse.plans import feed_quality

    def plan(job):
        return job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert "parse_json" not in plan(feed_quality.duplicate_view_ids).lower()
        assert "parse_json" not in plan(feed_quality.late_view_audit).lower()
        replay = feed_quality.offset_range_replay(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in replay and "SortMergeJoin" not in replay
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_report_plan_broadcasts_campaigns_and_stays_in_jvm(spark, data_dir):
    from viewpulse.plans import common
    from viewpulse.plans.view_reports import minute_report_of

    folder = f"{data_dir}/sf0.001"
    plan = minute_report_of(common.parsed_messages(spark, folder), common.campaigns(spark, folder))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_synthetic_views_are_repeatable_and_valid(spark):
    from viewpulse.sinks.report_store import keyed_messages
    from viewpulse.sources.synthetic import SAMPLE_CAMPAIGNS, synthetic_views

    a = synthetic_views(spark, 500, seed=5, partitions=3)
    b = synthetic_views(spark, 500, seed=5, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert len({r.view_id for r in rows}) == 500
    for r in rows:
        assert 1 <= (r.end_timestamp - r.start_timestamp).total_seconds() <= 600
        assert 1 <= r.banner_id <= 10 and r.campaign_id in SAMPLE_CAMPAIGNS and r.network_id is None
    # encoded as keyed messages, every view classifies as valid and parses back unchanged
    parsed = C.valid(C.classify(keyed_messages(a), "value")).select(*C.TYPED_VIEW_COLUMNS)
    assert sorted(parsed.collect()) == sorted(rows)


def _by_campaign(row):
    return row[1]


def test_campaign_csv_round_trip_keeps_every_name(spark, scratch):
    from viewpulse.sources.landed import read_campaigns_csv, write_campaigns_csv

    # made-up campaign names covering the awkward cases of a hand-kept file
    rows = [
        (1, 10, "Plain"),
        (1, 11, " padded  "),
        (2, 12, 'quote " inside'),
        (2, 13, "comma, inside"),
        (None, 14, "no network"),
        (3, 15, None),
        (3, 16, ""),
        (4, 17, "line\nbreak"),
        (4, 18, "Café 中文"),
        (5, 19, "x" * 5000),
    ]
    campaigns = spark.createDataFrame(rows, "network_id int, campaign_id int, campaign_name string")
    for i, order in enumerate(
        (["network_id", "campaign_id", "campaign_name"], ["campaign_id", "campaign_name", "network_id"])
    ):
        path = f"{scratch}/csv{i}"
        write_campaigns_csv(campaigns, path, order)
        back = read_campaigns_csv(spark, path).collect()
        assert sorted((tuple(r) for r in back), key=_by_campaign) == sorted(rows, key=_by_campaign)


def test_landed_json_lines_reader(spark, scratch):
    from viewpulse.sources.landed import read_landed_json_lines

    os.makedirs(f"{scratch}/landing")
    # made-up landed files: a byte-order mark with CRLF endings, a last line
    # without a line feed, and an empty file
    with open(f"{scratch}/landing/a.jsonl", "wb") as f:
        f.write('﻿{"a":1}\r\n\r\n{"b":2}\r\n'.encode())
    with open(f"{scratch}/landing/b.jsonl", "wb") as f:
        f.write(b'{"c":3}\n{"d":')
    open(f"{scratch}/landing/c.jsonl", "wb").close()
    rows = read_landed_json_lines(spark, f"{scratch}/landing").collect()
    got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.value) for r in rows)
    assert got == [
        ("a.jsonl", 1, '﻿{"a":1}\r'),
        ("a.jsonl", 2, "\r"),
        ("a.jsonl", 3, '{"b":2}\r'),
        ("b.jsonl", 1, '{"c":3}'),
        ("b.jsonl", 2, '{"d":'),
    ]


def test_backfill_replaces_only_its_range_and_is_idempotent(spark, scratch):
    schema = "campaign_id int, network_id int, minute_timestamp timestamp, avg_duration double, total_count long"
    first = spark.createDataFrame(
        [(1, 3, datetime(2025, 3, 3, 5, 59), 1.0, 1), (1, 3, datetime(2025, 3, 3, 6, 0), 1.0, 1), (2, 4, datetime(2025, 3, 3, 9, 0), 1.0, 1)],
        schema,
    )
    full = spark.createDataFrame(
        [
            (1, 3, datetime(2025, 3, 3, 5, 59), 9.0, 9),
            (1, 3, datetime(2025, 3, 3, 6, 0), 2.0, 2),
            (5, 3, datetime(2025, 3, 3, 8, 59), 3.0, 3),
            (2, 4, datetime(2025, 3, 3, 9, 0), 9.0, 9),
        ],
        schema,
    )
    path = f"{scratch}/report"
    S.write_report(first, path)
    start, end = datetime(2025, 3, 3, 6), datetime(2025, 3, 3, 9)
    S.overwrite_report_range(full, path, start, end)
    once = sorted(S.read_report(spark, path).drop("network_id_part", "minute_timestamp_part").collect())
    assert [(r.campaign_id, r.minute_timestamp.hour, r.total_count) for r in once] == [(1, 5, 1), (1, 6, 2), (2, 9, 1), (5, 8, 3)]
    S.overwrite_report_range(full, path, start, end)
    assert sorted(S.read_report(spark, path).drop("network_id_part", "minute_timestamp_part").collect()) == once
