"""Forecast of a day's views from the day before."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR = 3600


def forecast_day(views: DataFrame, campaigns: DataFrame, day: date) -> DataFrame:
    """campaign_id, hour_timestamp, expected_views and actual_views for every campaign and hour of a UTC ``day``.

    One hour of one campaign holds few views, so repeating yesterday's count
    repeats its chance.  The forecast starts from the campaign's views of the
    whole day before, spread over the hours as the views of all campaigns were.
    It moves towards the campaign's own count of the hour by as much as the
    campaign's hours differ from that spread beyond what chance explains.
    Views without a start or of other days change nothing.
    """
    start = int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp())
    since = F.floor((F.unix_micros("start_timestamp") - (start - 24 * HOUR) * 1_000_000) / (HOUR * 1_000_000))
    hour, today = F.pmod("since", F.lit(24)).cast("int"), F.col("since") >= 24
    counts = views.select("campaign_id", since.alias("since")).where("since BETWEEN 0 AND 47").groupBy("campaign_id", hour.alias("hour"))
    counts = counts.agg(F.count_if(~today).alias("before"), F.count_if(today).alias("actual_views"))
    every_hour = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    cells = campaigns.where("campaign_id IS NOT NULL").select("campaign_id").distinct().select("campaign_id", every_hour)
    cells = cells.join(counts, ["campaign_id", "hour"], "left").fillna(0, ["before", "actual_views"])

    # 24 rows, whatever the number of views.
    shares = cells.groupBy("hour").agg(F.sum("before").alias("all"))
    shares = shares.select("hour", F.try_divide("all", F.sum("all").over(Window.partitionBy(F.lit(0)))).alias("share"))
    campaign = Window.partitionBy("campaign_id")
    usual, before = F.col("usual"), F.col("before")
    spread = cells.join(F.broadcast(shares), "hour").withColumn("usual", F.coalesce(F.sum("before").over(campaign) * F.col("share"), F.lit(0.0)))
    beyond_chance = F.sum((before - usual) * (before - usual) - usual).over(campaign)
    own = spread.withColumn("own", F.greatest(F.lit(0.0), F.coalesce(F.try_divide(beyond_chance, F.sum(usual * usual).over(campaign)), F.lit(0.0))))
    return own.select(
        "campaign_id",
        F.timestamp_seconds(F.lit(start) + F.col("hour") * HOUR).alias("hour_timestamp"),
        (usual * (1 + F.col("own") * before) / (1 + F.col("own") * usual)).alias("expected_views"),
        "actual_views",
    )
