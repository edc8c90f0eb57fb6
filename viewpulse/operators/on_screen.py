"""How many views are on screen at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def peak_on_screen(views: DataFrame, span: str = "1 minute") -> DataFrame:
    """campaign_id, the most views on screen at one instant, and the first instant with so many.

    A view counts from its start up to, but not at, its end; one that ends at or
    before its start never does.  Every start adds one and every end takes one
    away.  Running sums are taken within spans of time and then over the spans'
    totals, so a campaign with many views is shared by many tasks.
    """
    shown = views.where("end_timestamp > start_timestamp")
    change = F.explode(F.array(F.struct(F.col("start_timestamp").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end_timestamp").alias("at"), F.lit(-1).alias("by"))))
    changes = shown.select("campaign_id", change.alias("change")).groupBy("campaign_id", "change.at").agg(F.sum("change.by").alias("by"))
    spanned = changes.withColumn("span", F.window("at", span).start)
    within = Window.partitionBy("campaign_id", "span").orderBy("at")
    # Of equal counts the earliest instant is the largest when times are negated.
    count = F.struct(F.sum("by").over(within).alias("n"), (-F.unix_micros("at")).alias("before"))
    spans = spanned.select("campaign_id", "span", "by", count.alias("count")).groupBy("campaign_id", "span").agg(F.max("count").alias("top"), F.sum("by").alias("by"))
    earlier = F.coalesce(F.sum("by").over(Window.partitionBy("campaign_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tops = spans.select("campaign_id", F.struct((F.col("top.n") + earlier).alias("n"), F.col("top.before").alias("before")).alias("top"))
    peak = tops.groupBy("campaign_id").agg(F.max("top").alias("top"))
    return peak.select("campaign_id", F.col("top.n").alias("peak_views"), F.timestamp_micros(-F.col("top.before")).alias("peak_start"))
