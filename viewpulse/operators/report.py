"""The view report: counts and average durations per campaign, network and window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import payload as P

REPORT_COLUMNS = ("campaign_id", "network_id", "minute_timestamp", "avg_duration", "total_count")


def window_report(
    enriched: DataFrame,
    window: str = "1 minute",
    time_column: str = "start_timestamp",
    out_column: str = "minute_timestamp",
) -> DataFrame:
    """Group enriched views by campaign, network and tumbling window of view start.

    ``avg_duration`` is the mean ``view_duration`` (nulls skipped, zero and
    negative durations counted); ``total_count`` counts non-null view ids,
    repeats included.  Windows without views produce no row.

    The aggregate is partial then final: each task pre-aggregates its rows
    before the shuffle, so a campaign holding a large share of all views
    sends one partial row per task and window, not its raw views.  The same
    code serves batch and streaming input; on a stream with a watermark on
    ``time_column``, append mode writes each window once, when it closes.
    """
    grouped = enriched.groupBy(
        F.window(F.col(time_column), window).alias("__window"), "network_id", "campaign_id"
    ).agg(F.avg("view_duration").alias("avg_duration"), F.count("view_id").alias("total_count"))
    return grouped.select(
        "campaign_id",
        "network_id",
        F.col("__window.start").alias(out_column),
        "avg_duration",
        "total_count",
    )


def with_partition_keys(report: DataFrame, time_column: str = "minute_timestamp") -> DataFrame:
    """Add the sink's partition keys: a copy of ``network_id`` and the UTC
    minute label ``yyyy-MM-dd-HH-mm``; both keys stay in the data as well."""
    return report.withColumns(
        {
            "network_id_part": F.col("network_id"),
            "minute_timestamp_part": P.utc_minute_label(F.col(time_column)),
        }
    )
