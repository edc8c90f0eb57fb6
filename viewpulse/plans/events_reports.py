"""Reports keyed by text labels, for views that come from other event tables.

A view set built from any event source (id, start, end, campaign) gets the
same minute or hour report as the landed feed, with the window named by a
UTC text label instead of a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import payload as P
from viewpulse.operators import classify as C
from viewpulse.operators.enrich import enrich
from viewpulse.operators.report import window_report


def minute_labelled_report(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Minute report with ``minute_label`` (UTC ``yyyy-MM-dd-HH-mm``)."""
    r = window_report(enrich(views, campaigns), "1 minute", out_column="__start")
    return r.select(
        "campaign_id", "network_id", P.utc_minute_label(F.col("__start")).alias("minute_label"), "avg_duration", "total_count"
    )


def hourly_labelled_report(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Hourly report with ``hour_label`` (UTC ``yyyy-MM-dd-HH``)."""
    r = window_report(enrich(views, campaigns), "1 hour", out_column="__start")
    return r.select(
        "campaign_id", "network_id", P.utc_hour_label(F.col("__start")).alias("hour_label"), "avg_duration", "total_count"
    )


def outcome_counts(bodies: DataFrame, body: str = "value") -> DataFrame:
    """Classify bodies and count rows per outcome: the reject reason, or 'valid'."""
    classified = C.classify(bodies, body)
    return classified.groupBy(F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )
