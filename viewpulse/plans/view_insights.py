"""What views tell about campaigns and banners: peaks, comparisons and typical durations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.operators.enrich import with_duration
from viewpulse.operators.forecast import forecast_day
from viewpulse.operators.on_screen import peak_on_screen
from viewpulse.plans import common, view_store
from viewpulse.session import run_folder

SKETCH_SIZE = 800  # rank error below half a percent
FORECAST_DAY = date(2025, 3, 4)


def distinct_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every view of both landing channels once, however often it was sent or landed."""
    return view_store.landed_sightings(spark, folder).select(*view_store.VIEW_COLUMNS).distinct()


def peak_views(spark: SparkSession, folder: str) -> DataFrame:
    """The most views each campaign had on screen at one instant, and when that was first so."""
    return peak_on_screen(distinct_views(spark, folder))


def _deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample variance divided by n, from exact sums of whole durations."""
    wide = n.cast("decimal(18,0)")
    return (wide * squares - total * total).cast("double") / (n * n * (n - 1)).cast("double")


def compare_banners(views: DataFrame) -> DataFrame:
    """Mean duration of each banner's views in a campaign against that of the campaign's other banners.

    Returns campaign_id, banner_id, views, avg_duration, rest_views,
    rest_avg_duration (null without other views) and standard_error of the
    difference (null if either side has fewer than two views).  Views are summed
    per banner first; the rest is the campaign's sums less the banner's own.
    """
    whole = F.col("view_duration").cast("decimal(18,0)")
    sums = {"n": F.count("*"), "total": F.sum("view_duration").cast("decimal(18,0)"), "squares": F.sum((whole * whole).cast("decimal(28,0)")).cast("decimal(32,0)")}
    banners = with_duration(views).groupBy("campaign_id", "banner_id").agg(*[c.alias(name) for name, c in sums.items()])
    campaign = Window.partitionBy("campaign_id")
    rest = {f"rest_{c}": (F.sum(c).over(campaign) - F.col(c)).cast(banners.schema[c].dataType) for c in sums}
    both = banners.select("*", *[c.alias(name) for name, c in rest.items()])
    own, other = (_deviation(*(F.col(f"{side}{c}") for c in sums)) for side in ("", "rest_"))
    return both.select(
        "campaign_id",
        "banner_id",
        F.col("n").alias("views"),
        (F.col("total").cast("double") / F.col("n")).alias("avg_duration"),
        F.col("rest_n").alias("rest_views"),
        F.when(F.col("rest_n") > 0, F.col("rest_total").cast("double") / F.col("rest_n")).alias("rest_avg_duration"),
        F.when((F.col("n") > 1) & (F.col("rest_n") > 1), F.sqrt(own + other)).alias("standard_error"),
    )


def banner_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """How long each banner is viewed compared with the campaign's other banners."""
    return compare_banners(distinct_views(spark, folder))


def store_hourly_durations(views: DataFrame, path: str) -> None:
    """Write one summary of durations per campaign and hour: a mergeable quantile sketch."""
    hourly = with_duration(views).groupBy("campaign_id", F.window("start_timestamp", "1 hour").start.alias("hour"))
    hourly.agg(F.count("*").alias("views"), F.kll_sketch_agg_double("view_duration", F.lit(SKETCH_SIZE)).alias("durations")).write.parquet(path)


def duration_summary(stored: DataFrame) -> DataFrame:
    """Median and 90th-percentile durations per campaign by hour and by day, from stored summaries alone."""
    days = stored.groupBy("campaign_id", F.window("hour", "1 day").start.alias("period_start")).agg(F.sum("views").alias("views"), F.kll_merge_agg_double("durations").alias("durations"))
    hours = stored.select("campaign_id", F.lit("hour").alias("period"), F.col("hour").alias("period_start"), "views", "durations")
    both = hours.unionByName(days.withColumn("period", F.lit("day")))
    median, high = (F.kll_sketch_get_quantile_double("durations", F.lit(rank)) for rank in (0.5, 0.9))
    return both.select("campaign_id", "period", "period_start", "views", median.alias("median_duration"), high.alias("p90_duration"))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical durations of topic views; days are rolled up from the stored hours."""
    path = f"{run_folder(spark, 'duration_percentiles')}/hours"
    store_hourly_durations(common.parsed_messages(spark, folder), path)
    return duration_summary(spark.read.parquet(path))


def delivery_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How many topic views each campaign was to get in every hour of a day, by the day before, and how many it got."""
    return forecast_day(common.parsed_messages(spark, folder), common.campaigns(spark, folder), FORECAST_DAY)


_VIEWS = f"SELECT *, {common.VIEW_DURATION_SQL} AS seconds FROM ({view_store.VIEW_STORE_SQL})"

PEAK_VIEWS_SQL = f"""
WITH shown AS (SELECT * FROM ({view_store.VIEW_STORE_SQL}) WHERE end_timestamp > start_timestamp),
moments AS (SELECT DISTINCT campaign_id, start_timestamp AS moment FROM shown),
counts AS (
  SELECT m.campaign_id, moment, count(*) AS n FROM moments m
  JOIN shown s ON s.campaign_id = m.campaign_id AND s.start_timestamp <= moment AND s.end_timestamp > moment
  GROUP BY ALL
)
SELECT campaign_id, max(n) AS peak_views, min(moment) FILTER (n = most) AS peak_start
FROM (SELECT *, max(n) OVER (PARTITION BY campaign_id) AS most FROM counts) GROUP BY campaign_id
"""

BANNER_COMPARISON_SQL = f"""
WITH views AS ({_VIEWS}),
banners AS (SELECT DISTINCT campaign_id, banner_id FROM views),
sides AS (
  SELECT b.campaign_id, b.banner_id, v.banner_id = b.banner_id AS own, count(*) AS n, avg(seconds) AS mean, var_samp(seconds) AS spread
  FROM banners b JOIN views v USING (campaign_id) GROUP BY ALL
)
SELECT o.campaign_id, o.banner_id, o.n AS views, o.mean AS avg_duration, coalesce(r.n, 0) AS rest_views, r.mean AS rest_avg_duration,
       sqrt(o.spread / o.n + r.spread / r.n) AS standard_error
FROM sides o LEFT JOIN sides r ON r.campaign_id = o.campaign_id AND r.banner_id = o.banner_id AND NOT r.own
WHERE o.own
"""
