"""Typed views, durations and the campaign join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import payload as P
from viewpulse.operators import classify as C

# The campaign dimension is broadcast when it has at most this many rows.
# A hand-kept dimension is far below it; a larger one is joined by shuffle.
BROADCAST_ROW_LIMIT = 1_000_000


def views(classified: DataFrame, *keep: str) -> DataFrame:
    """Valid rows as flat typed views, with the given source columns in front."""
    return C.valid(classified).select(*keep, *C.TYPED_VIEW_COLUMNS)


def with_duration(views_df: DataFrame, name: str = "view_duration") -> DataFrame:
    """Add the view's duration in seconds (whole end second minus whole start second)."""
    return views_df.withColumn(name, P.view_duration(F.col("start_timestamp"), F.col("end_timestamp")))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check is one small count on the dimension before the join is planned;
    a dimension beyond the bound is left to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_campaigns(
    views_df: DataFrame,
    campaigns: DataFrame,
    network_from: str = "campaign",
    *,
    keep_view_network: str | None = None,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Inner-join views to campaigns on ``campaign_id``.

    A view whose campaign is unknown (or null) gets no row; a campaign listed
    twice gives the view twice.  ``network_from="campaign"`` takes
    ``network_id`` from the dimension, ``"event"`` keeps the view's own.
    ``keep_view_network`` names a column that keeps the view's network as well.

    The dimension is small and fixed, so it is broadcast behind a row-count
    check: the large view side is never shuffled for the join, and a hot
    campaign costs nothing extra.
    """
    if network_from not in ("campaign", "event"):
        raise ValueError("network_from must be 'campaign' or 'event'")
    dim = campaigns.select(
        F.col("campaign_id").alias("__cid"), F.col("network_id").alias("__campaign_network")
    ).filter(F.col("__cid").isNotNull())
    dim = bounded_broadcast(dim, broadcast_limit)
    joined = views_df.join(dim, views_df["campaign_id"] == dim["__cid"], "inner").drop("__cid")
    if keep_view_network:
        joined = joined.withColumn(keep_view_network, F.col("network_id"))
    if network_from == "campaign":
        joined = joined.withColumn("network_id", F.col("__campaign_network"))
    return joined.drop("__campaign_network")


def enrich(
    views_df: DataFrame,
    campaigns: DataFrame,
    network_from: str = "campaign",
    **kwargs,
) -> DataFrame:
    """Join views to campaigns and add ``view_duration``."""
    return with_duration(join_campaigns(views_df, campaigns, network_from, **kwargs))


def minute_window(ts: Column, length: str = "1 minute") -> Column:
    """Start of the epoch-aligned window of ``length`` holding ``ts``.

    Windows are aligned to the epoch, so minutes and hours are UTC minutes
    and hours regardless of the session time zone.
    """
    return F.window(ts, length).start
