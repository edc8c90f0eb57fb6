"""Peaks, banner comparison, duration summaries, missing offsets and on-air periods against plain Python. All views are made up."""

from __future__ import annotations

import json
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from viewpulse.operators.offsets import missing_offset_ranges
from viewpulse.operators.on_screen import peak_on_screen
from viewpulse.plans.view_insights import compare_banners, duration_summary, store_hourly_durations

T0 = datetime(2025, 3, 3, 23, 58, tzinfo=timezone.utc)
VIEWS = "view_id string, start_timestamp timestamp, end_timestamp timestamp, banner_id long, campaign_id int, network_id int"


@pytest.fixture(scope="module")
def views() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(700):
        start = T0 + timedelta(seconds=rng.choice([rng.randint(0, 400), 60, 3600 + rng.random()]))
        seconds = rng.choice([0, -5, 1, 60, rng.randint(1, 200), 10**9 if i % 90 == 0 else 7])
        rows.append((str(i), start, start + timedelta(seconds=seconds), rng.choice([1, 2, 2, 3]), rng.choice([1, 1, 1, 2, 3]), None))
    return [*rows, ("x", T0, T0, 9, 9, None), ("y", T0, T0 + timedelta(seconds=4), 9, 10, None)]


def test_peaks_equal_a_count_at_every_start(spark, views):
    peaks = {}
    for campaign in {v[4] for v in views}:
        shown = [v for v in views if v[4] == campaign and v[2] > v[1]]
        counts = [(sum(v[1] <= at < v[2] for v in shown), at) for at in {v[1] for v in shown}]
        if counts:
            most = max(counts)[0]
            peaks[campaign] = (most, min(at for n, at in counts if n == most))
    found = peak_on_screen(spark.createDataFrame(views, VIEWS)).withColumn("peak_start", F.unix_micros("peak_start")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {c: (n, round(at.timestamp() * 1e6)) for c, (n, at) in peaks.items()}


def test_banners_equal_plain_statistics(spark, views):
    seconds = defaultdict(lambda: defaultdict(list))
    for v in views:
        seconds[v[4]][v[3]].append(Fraction(int(v[2].timestamp() // 1) - int(v[1].timestamp() // 1)))
    found = compare_banners(spark.createDataFrame(views, VIEWS)).collect()
    assert len(found) == sum(len(b) for b in seconds.values())
    for r in found:
        own = seconds[r.campaign_id][r.banner_id]
        rest = [s for banner, all_of in seconds[r.campaign_id].items() if banner != r.banner_id for s in all_of]
        assert (r.views, r.rest_views) == (len(own), len(rest))
        assert r.avg_duration == pytest.approx(float(statistics.mean(own)))
        assert r.rest_avg_duration == (pytest.approx(float(statistics.mean(rest))) if rest else None)
        error = (statistics.variance(own) / len(own) + statistics.variance(rest) / len(rest)) ** 0.5 if min(len(own), len(rest)) > 1 else None
        assert r.standard_error == (pytest.approx(float(error), rel=1e-9) if error is not None else None)


def test_summaries_rank_durations_within_two_percent(spark, scratch):
    rng = random.Random(6)
    rows = [(str(i), t, t + timedelta(seconds=int(rng.expovariate(0.01))), 1, 1, None) for i in range(20_000) for t in [T0 + timedelta(seconds=rng.randint(0, 20_000))]]
    store_hourly_durations(spark.createDataFrame(rows, VIEWS), f"{scratch}/hours")
    groups = defaultdict(list)
    for _, start, end, *_ in rows:
        for period, size in (("hour", 3600), ("day", 86400)):
            groups[period, start.timestamp() // size * size].append((end - start).total_seconds())
    found = duration_summary(spark.read.parquet(f"{scratch}/hours")).withColumn("period_start", F.unix_seconds("period_start")).collect()
    assert {(r.period, r.period_start): r.views for r in found} == {k: len(v) for k, v in groups.items()}
    for r in found:
        durations = groups[r.period, r.period_start]
        for value, rank in ((r.median_duration, 0.5), (r.p90_duration, 0.9)):
            assert sum(d < value for d in durations) <= (rank + 0.02) * len(durations)
            assert sum(d <= value for d in durations) >= (rank - 0.02) * len(durations)


@pytest.mark.parametrize("span", [3, 1_000_000])
def test_missing_offsets_equal_a_plain_scan(spark, span):
    rng = random.Random(span)
    offsets = {p: sorted(rng.sample(range(5, 90), 40)) for p in range(3)} | {7: [4]}
    rows = [(p, o, T0 + timedelta(seconds=o)) for p, own in offsets.items() for o in own for _ in range(rng.choice([1, 1, 2]))]
    wanted = {(p, a + 1, b - 1, b - a - 1, a, b) for p, own in offsets.items() for a, b in zip(own, own[1:], strict=False) if b > a + 1}
    given = spark.createDataFrame([*rows, (None, 1, T0), (1, None, T0)], "topic_partition int, topic_offset long, broker_time timestamp")
    second = [(F.unix_seconds(c) - int(T0.timestamp())).alias(c) for c in ("seen_before", "seen_after")]
    found = missing_offset_ranges(given, span).select("topic_partition", "first_offset", "last_offset", "messages", *second)
    assert {tuple(r) for r in found.collect()} == wanted
