"""The view store changes only by what is new; the invented feed holds the values it promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.sql_compare import normalise
from viewpulse.plans import view_reports, view_store


def test_update_adds_only_what_is_new(spark, data_dir, scratch):
    sightings = view_store.landed_sightings(spark, f"{data_dir}/odd")
    path = f"{scratch}/views"
    early = sightings.where(F.col("banner_id") % 2 == 0)
    view_store.update_view_store(early, path)
    view_store.update_view_store(sightings, path)
    files = sorted(spark.read.parquet(path).inputFiles())
    view_store.update_view_store(sightings, path)
    assert sorted(spark.read.parquet(path).inputFiles()) == files
    once = f"{scratch}/once"
    view_store.update_view_store(sightings, once)
    rows = [[tuple(r) for r in view_store.read_view_store(spark, p).collect()] for p in (path, once)]
    assert rows[0] and normalise(rows[0]) == normalise(rows[1])


def test_invented_feed_has_one_even_view_per_message(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    feed = view_reports.synthetic_view_feed(spark, folder)
    seconds = F.unix_micros("end_timestamp") / 1e6 - F.unix_micros("start_timestamp") / 1e6
    n, ids, keyed, mean, low, high = feed.agg(
        F.count("*"), F.count_distinct("view_id"), F.count_if(F.col("msg_key") == F.col("view_id")), F.avg(seconds), F.min(seconds), F.max(seconds)
    ).first()
    assert n == ids == keyed == spark.read.parquet(f"{folder}/view_messages.parquet").count()
    assert mean == pytest.approx(300.5, rel=0.05) and low >= 1 and high <= 600
    banners = {r.banner_id: r["count"] / n for r in feed.groupBy("banner_id").count().collect()}
    assert set(banners) == set(range(1, 11)) and all(0.08 < share < 0.12 for share in banners.values())
