"""A lasting table of views that holds each view once, however often it was sent or landed.

The store is a Parquet folder of counts per view and only ever grows: an update
compares what the store holds with what has landed and appends the difference.
Updating again without new views appends nothing, and an update that was
stopped midway is completed by the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import classify as C
from viewpulse.plans import common
from viewpulse.session import run_folder

VIEW_COLUMNS = C.TYPED_VIEW_COLUMNS
COUNTS = ("message_rows", "line_rows")


def _per_view(counts: DataFrame) -> DataFrame:
    """Sums per view; views are the same when all six fields are, nulls included."""
    sums = counts.groupBy(*VIEW_COLUMNS).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return sums.where(" OR ".join(f"{c} != 0" for c in COUNTS))


def update_view_store(sightings: DataFrame, path: str) -> None:
    """Append to the store at ``path`` what it lacks of ``sightings``: view columns, message_rows and line_rows."""
    spark = sightings.sparkSession
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = sightings.limit(0)
    held = stored.select(*VIEW_COLUMNS, *[(-F.col(c)).alias(c) for c in COUNTS])
    changes = common.staged(spark, _per_view(sightings.unionByName(held)), "view_store_changes")
    if stored.isEmpty() or not changes.isEmpty():
        changes.write.mode("append").parquet(path)


def read_view_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per view with the number of messages and file lines that hold it."""
    return _per_view(spark.read.parquet(path))


def landed_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid topic message and valid file line, marked by channel."""
    sent = common.parsed_messages(spark, folder).select(*VIEW_COLUMNS, F.lit(1).cast("long").alias(COUNTS[0]), F.lit(0).cast("long").alias(COUNTS[1]))
    landed = common.parsed_lines(spark, folder).select(*VIEW_COLUMNS, F.lit(0).cast("long").alias(COUNTS[0]), F.lit(1).cast("long").alias(COUNTS[1]))
    return sent.unionByName(landed)


def view_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both landing channels into a view store in a new run folder and return its views."""
    path = f"{run_folder(spark, 'view_store')}/views"
    update_view_store(landed_sightings(spark, folder), path)
    return read_view_store(spark, path)


_VIEWS = ", ".join(VIEW_COLUMNS)
VIEW_STORE_SQL = f"""
SELECT {_VIEWS}, count(*) FILTER (sent) AS message_rows, count(*) FILTER (NOT sent) AS line_rows
FROM (
  SELECT {_VIEWS}, true AS sent FROM ({common.CLASSIFIED_MESSAGES_SQL}) WHERE reject_reason IS NULL
  UNION ALL
  SELECT {_VIEWS}, false AS sent FROM ({common.CLASSIFIED_LINES_SQL}) WHERE reject_reason IS NULL
)
GROUP BY ALL
"""
