"""Missing offsets of a topic's partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPAN = 1_000_000


def missing_offset_ranges(messages: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per longest range of offsets that lie between two messages of a partition but have none.

    Returns topic_partition, first_offset, last_offset, messages (how many are
    missing), and the broker_time of the nearest message below and above.  Rows
    with equal partition and offset are one message.  Neighbours are compared
    within spans of ``span`` offsets, then from span to span, so a busy partition
    is shared by many tasks.
    """
    known = messages.where("topic_partition IS NOT NULL AND topic_offset IS NOT NULL")
    once = known.groupBy("topic_partition", F.floor(F.col("topic_offset") / span).alias("part"), "topic_offset").agg(F.min("broker_time").alias("broker_time"))
    here = F.struct("topic_offset", "broker_time")
    inside = Window.partitionBy("topic_partition", "part").orderBy("topic_offset")
    pairs = once.select("topic_partition", F.lag(here).over(inside).alias("below"), here.alias("above"))
    ends = once.groupBy("topic_partition", "part").agg(F.min(here).alias("above"), F.max(here).alias("last"))
    between = ends.select("topic_partition", F.lag("last").over(Window.partitionBy("topic_partition").orderBy("part")).alias("below"), "above")
    return pairs.unionByName(between).where("above.topic_offset > below.topic_offset + 1").select(
        "topic_partition",
        (F.col("below.topic_offset") + 1).alias("first_offset"),
        (F.col("above.topic_offset") - 1).alias("last_offset"),
        (F.col("above.topic_offset") - F.col("below.topic_offset") - 1).alias("messages"),
        F.col("below.broker_time").alias("seen_before"),
        F.col("above.broker_time").alias("seen_after"),
    )


MISSING_OFFSET_RANGES_SQL = """
WITH once AS (
  SELECT topic_partition, topic_offset, min(timezone('UTC', broker_time)) AS broker_time FROM {messages} GROUP BY ALL
), pairs AS (
  SELECT topic_partition, topic_offset AS above, broker_time AS seen_after,
         lag(topic_offset) OVER w AS below, lag(broker_time) OVER w AS seen_before
  FROM once WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
SELECT topic_partition, below + 1 AS first_offset, above - 1 AS last_offset, above - below - 1 AS messages, seen_before, seen_after
FROM pairs WHERE above > below + 1
"""
