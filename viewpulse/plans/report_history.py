"""The minute report kept up to date day by day, without reading earlier days again.

Every run adds one day of messages, late ones included, to the stored figures and
publishes the days of the report that change in one step.  A run that stops
before that leaves nothing that counts, and a day that has been published is not
added again.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from viewpulse.operators import classify as C
from viewpulse.operators.enrich import enrich, minute_window
from viewpulse.plans import common
from viewpulse.session import run_folder
from viewpulse.sinks.report_layers import commit_layer, commits, read_layers, write_layer
from viewpulse.sinks.report_store import REPORT_FOLDER_SCHEMA, write_quarantine

GROUP = ("campaign_id", "network_id", "minute_timestamp")
# Next to the report's columns a layer keeps exact sums; readers of the report skip them.
FIGURES_SCHEMA = StructType([*REPORT_FOLDER_SCHEMA.fields, StructField("total_duration", LongType())])

CHANGES_SCHEMA = "run_date date, campaign_id int, network_id int, minute_timestamp timestamp, avg_duration double, total_count long, added_count long"
REJECTED_SCHEMA = "topic_partition int, topic_offset long, reject_reason string"


def _figures(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    rows = enrich(views, campaigns).withColumn("minute_timestamp", minute_window(F.col("start_timestamp")))
    return rows.groupBy(*GROUP).agg(F.count("view_id").alias("total_count"), F.sum(F.col("view_duration").cast("long")).alias("total_duration"))


def add_day(messages: DataFrame, campaigns: DataFrame, path: str, day: date) -> None:
    """Add the messages that reached the broker on a UTC ``day`` to the report at ``path``, once."""
    spark = messages.sparkSession
    if any(c.run == str(day) for c in commits(spark, path)):
        return
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    todays = messages.where((F.col("broker_time") >= F.lit(start)) & (F.col("broker_time") < F.lit(start + timedelta(days=1))))
    columns = ("topic_partition", "topic_offset", "reject_reason", *C.TYPED_VIEW_COLUMNS)
    classified = common.staged(spark, C.classify(todays, "value").select(*columns), "classified_day")
    new = common.staged(spark, _figures(C.valid(classified), campaigns), "figures_of_day")

    # Labels begin with the date, and "~" sorts behind all that follows it.
    days = [str(r.day) for r in new.select(F.to_date("minute_timestamp").alias("day")).distinct().collect()]
    ranges = [(d, f"{d}~") for d in days]
    held = read_layers(spark, path, FIGURES_SCHEMA, ranges)
    figures = ("total_count", "total_duration", "added_count")
    both = held.select(*GROUP, *figures[:2], F.lit(0).cast("long").alias("added_count")).unionByName(new.withColumn("added_count", F.col("total_count")))
    summed = both.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in figures]).withColumn("avg_duration", F.col("total_duration") / F.col("total_count"))
    merged = common.staged(spark, summed, "merged_day")
    layer = write_layer(merged.drop("added_count"), path)
    changed = merged.where("added_count > 0").select(F.lit(day).alias("run_date"), *GROUP, "avg_duration", "total_count", "added_count")
    changed.write.parquet(f"{path}/changes/{layer}")
    write_quarantine(C.rejected(classified).select("topic_partition", "topic_offset", "reject_reason"), f"{path}/rejected/{layer}")
    commit_layer(spark, path, layer, ranges or [("", "")], str(day))


def _published(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    """Rows that published runs wrote next to the report."""
    folders = {f"{path}/{table}/{c.layer}" for c in commits(spark, path)}
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def changes(spark: SparkSession, path: str) -> DataFrame:
    """Every figure that a run changed: its value after the run, and the views the run brought."""
    return _published(spark, path, "changes", CHANGES_SCHEMA)


def rejected_messages(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine of all published runs: position and reason of every rejected message."""
    return _published(spark, path, "rejected", REJECTED_SCHEMA)


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Add the topic day by day to a new report and return every figure that changed."""
    path = f"{run_folder(spark, 'report_history')}/report"
    messages, campaigns = common.messages(spark, folder), common.campaigns(spark, folder)
    for row in messages.select(F.to_date("broker_time").alias("day")).distinct().orderBy("day").collect():
        add_day(messages, campaigns, path, row.day)
    return changes(spark, path)


REPORT_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, CAST(timezone('UTC', broker_time) AS DATE) AS run_date FROM ({common.CLASSIFIED_MESSAGES_SQL}) WHERE reject_reason IS NULL
), added AS (
  SELECT run_date, v.campaign_id, c.network_id, time_bucket(INTERVAL 1 minute, v.start_timestamp) AS minute_timestamp,
         count(*) AS n, sum({common.VIEW_DURATION_SQL}) AS seconds
  FROM v JOIN campaigns c ON v.campaign_id = c.campaign_id GROUP BY ALL
)
SELECT run_date, campaign_id, network_id, minute_timestamp, sum(seconds) OVER w / sum(n) OVER w AS avg_duration,
       CAST(sum(n) OVER w AS BIGINT) AS total_count, n AS added_count
FROM added WINDOW w AS (PARTITION BY campaign_id, network_id, minute_timestamp ORDER BY run_date)
"""
