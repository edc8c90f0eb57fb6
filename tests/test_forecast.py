"""The delivery forecast against plain Python, and against repeating yesterday's counts. All views are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from viewpulse.operators.forecast import forecast_day

DAY = date(2025, 3, 4)
T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
VIEWS = "campaign_id int, start_timestamp timestamp"


@pytest.fixture(scope="module")
def views() -> list[tuple]:
    """Two days of one pattern: busy evenings, and one campaign that runs in the morning only."""
    rng = random.Random(11)
    rows = []
    for day in range(2):
        for campaign in range(1, 31):
            for _ in range(40 + 4 * campaign):
                hour = rng.choice([6, 7, 8]) if campaign == 30 else min(23, int(rng.triangular(0, 24, 20)))
                rows.append((campaign, T0 + timedelta(days=day, hours=hour, seconds=rng.random() * 3599)))
    return rows


def forecast(spark, rows, campaigns):
    found = forecast_day(spark.createDataFrame(rows, VIEWS), spark.createDataFrame([(c,) for c in campaigns], "campaign_id int"), DAY)
    found = found.withColumn("hour", (F.unix_seconds("hour_timestamp") - int(T0.timestamp())) / 3600 - 24).collect()
    assert len({(r.campaign_id, r.hour) for r in found}) == len(found)
    return {(r.campaign_id, int(r.hour)): (r.expected_views, r.actual_views) for r in found}


def test_forecast_equals_plain_python(spark, views):
    odd = [(1, None), (None, T0), (99, T0), (1, T0 - timedelta(microseconds=1)), (1, T0 + timedelta(days=2)), (2, T0), (2, T0 + timedelta(days=1))]
    rows, campaigns = views + odd, [*range(1, 31), 77]
    found = forecast(spark, rows, [*campaigns, None, 1])
    counts = Counter((c, (at - T0) // timedelta(hours=1)) for c, at in rows if at and c in campaigns)
    total = sum(n for (_, hour), n in counts.items() if 0 <= hour < 24)
    assert set(found) == {(c, h) for c in campaigns for h in range(24)}
    for c in campaigns:
        own = [counts[c, h] for h in range(24)]
        usual = [sum(own) * sum(counts[x, h] for x in campaigns) / total for h in range(24)]
        squares = sum(u * u for u in usual)
        spread = max(0, sum((n - u) ** 2 - u for n, u in zip(own, usual, strict=True)) / squares) if squares else 0
        for h in range(24):
            expected = usual[h] * (1 + spread * own[h]) / (1 + spread * usual[h])
            assert found[c, h] == (pytest.approx(expected), counts[c, 24 + h])


def test_forecast_beats_repeating_yesterday(spark, views):
    found = forecast(spark, views, range(1, 31))
    before = Counter((c, (at - T0) // timedelta(hours=1)) for c, at in views)
    error = sum((expected - actual) ** 2 for expected, actual in found.values())
    assert error < 0.75 * sum((before[cell] - actual) ** 2 for cell, (_, actual) in found.items())


def test_views_of_other_days_change_no_forecast(spark, views):
    first_day = [v for v in views if v[1] < T0 + timedelta(days=1)]
    whole, alone = forecast(spark, views, range(1, 31)), forecast(spark, first_day, range(1, 31))
    assert {k: v[0] for k, v in whole.items()} == pytest.approx({k: v[0] for k, v in alone.items()})


def test_no_views_and_no_campaigns(spark):
    assert set(forecast(spark, [], [5]).values()) == {(0.0, 0)}
    assert forecast(spark, [(5, T0)], []) == {}
