"""Repeatable synthetic view logs, generated in parallel by Spark.

Views look like those the producers send: a UUID-shaped id, a start inside a
time span, an end 1 to 600 whole seconds later, a banner from 1 to 10 and a
campaign drawn from a list; no network.  Every value is derived from a hash
of (seed, row id, field), so the same arguments give the same rows on any
cluster and any number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Campaign ids of the hand-kept sample dimension: 10, 20, ..., 140.
SAMPLE_CAMPAIGNS = tuple(range(10, 150, 10))


def _draw(seed: int, salt: str) -> Column:
    """A non-negative pseudo-random long per row, fixed by seed, row id and salt."""
    return F.abs(F.xxhash64(F.lit(seed), F.col("id"), F.lit(salt)))


def _uuid_text(seed: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")))
    return F.concat_ws(
        "-", h.substr(1, 8), h.substr(9, 4), F.concat(F.lit("4"), h.substr(14, 3)), h.substr(17, 4), h.substr(21, 12)
    )


def synthetic_views(
    spark: SparkSession,
    n: int,
    campaign_ids: Sequence[int] = SAMPLE_CAMPAIGNS,
    *,
    start: datetime = datetime(2025, 3, 3, tzinfo=timezone.utc),
    span_seconds: int = 86_400,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` typed views: view_id, start_timestamp, end_timestamp, banner_id, campaign_id, network_id (null)."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    campaigns = F.array(*[F.lit(int(c)) for c in campaign_ids])
    begin = F.lit(start).cast("timestamp")
    offset = (_draw(seed, "start") % F.lit(span_seconds * 1_000_000)).cast("long")
    start_ts = F.timestamp_micros(F.unix_micros(begin) + offset)
    seconds = (_draw(seed, "length") % 600 + 1).cast("int")
    return ids.select(
        _uuid_text(seed).alias("view_id"),
        start_ts.alias("start_timestamp"),
        (start_ts + F.make_dt_interval(secs=seconds)).alias("end_timestamp"),
        (_draw(seed, "banner") % 10 + 1).cast("long").alias("banner_id"),
        F.element_at(campaigns, (_draw(seed, "campaign") % len(campaign_ids) + 1).cast("int")).alias("campaign_id"),
        F.lit(None).cast("int").alias("network_id"),
    )


def views_at(arrivals: DataFrame, campaigns: DataFrame, time_column: str = "broker_time") -> DataFrame:
    """One random view per row of ``arrivals``, started at its ``time_column``.

    Campaigns are drawn from the distinct ids of ``campaigns``, a small dimension.
    Values differ from run to run, so write the views before using them twice.
    """
    ids = campaigns.agg(F.collect_set("campaign_id").alias("ids"))
    drawn = arrivals.select(F.col(time_column).alias("start_timestamp")).crossJoin(F.broadcast(ids))
    seconds = (F.floor(F.rand() * 600) + 1).cast("int")
    return drawn.select(
        F.expr("uuid()").alias("view_id"),
        "start_timestamp",
        (F.col("start_timestamp") + F.make_dt_interval(secs=seconds)).alias("end_timestamp"),
        (F.floor(F.rand() * 10) + 1).cast("long").alias("banner_id"),
        F.get("ids", F.floor(F.rand() * F.size("ids")).cast("int")).alias("campaign_id"),
        F.lit(None).cast("int").alias("network_id"),
    )
