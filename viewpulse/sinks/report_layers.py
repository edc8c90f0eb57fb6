"""A report folder whose readers never see a change half done.

The folder holds layers.  A layer is a complete partitioned report for some ranges
of minutes and replaces what earlier layers say about them.  It is written
first and then made live by one small commit file that names it; a file appears
whole or not at all.  A run that stops before its commit leaves files that no
reader looks at, and readers that began before a commit go on with the layers
they know, as none is ever changed or deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewpulse.sinks.report_store import REPORT_FOLDER_SCHEMA, minute_label_at_or_after, read_report, write_report

COMMIT_SCHEMA = "version long, layer string, first_label string, end_label string, run string"
FIRST, END = "", "~"  # labels before and after all minutes


def commits(spark: SparkSession, path: str) -> list:
    """Committed layers, one row per range of minute labels, from the newest to the oldest."""
    try:
        made = spark.read.schema(COMMIT_SCHEMA).json(f"{path}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return made.orderBy(F.desc("version"), F.desc("layer")).collect()


def commit_layer(spark: SparkSession, path: str, layer: str, ranges: list[tuple[str, str]], run: str | None = None) -> None:
    """Make a written layer live for all its ranges of minute labels at once; ``run`` names the run that made it."""
    version = max((c.version for c in commits(spark, path)), default=0) + 1
    rows = [(version, layer, first, end, run) for first, end in ranges]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{path}/commits")


def write_layer(report: DataFrame, path: str) -> str:
    """Write a report as a layer that no reader sees yet, and return its name."""
    layer = f"layer-{uuid.uuid4().hex[:12]}"
    write_report(report, f"{path}/{layer}")
    return layer


def add_layer(report: DataFrame, path: str, start: datetime | None = None, end: datetime | None = None) -> None:
    """Replace the report's minutes in ``[start, end)``, by default all, with ``report``'s rows.

    Rows outside the range are left out.  Minutes in the range that ``report``
    lacks have no rows afterwards.
    """
    if start is not None:
        report = report.where(F.col("minute_timestamp") >= F.lit(start))
    if end is not None:
        report = report.where(F.col("minute_timestamp") < F.lit(end))
    labels = FIRST if start is None else minute_label_at_or_after(start), END if end is None else minute_label_at_or_after(end)
    commit_layer(report.sparkSession, path, write_layer(report, path), [labels])


def read_layers(
    spark: SparkSession, path: str, schema: StructType = REPORT_FOLDER_SCHEMA, ranges: list[tuple[str, str]] | None = None
) -> DataFrame:
    """The live report, partition columns included; with ``ranges`` only the minutes whose labels lie in one of them.

    Each layer gives the minutes that no newer one covers.  Only layers that have
    such minutes are listed, once each, and only their partition directories are read.
    """
    label = F.col("minute_timestamp_part")
    wanted = [(FIRST, END)] if ranges is None else ranges
    live, newer = {}, []
    for commit in commits(spark, path):
        first, end = commit.first_label, commit.end_label
        over = [(a, b) for a, b in newer if a < end and first < b]
        newer.append((first, end))
        if any(a <= first and end <= b for a, b in over):
            continue
        own = [(max(first, a), min(end, b)) for a, b in wanted if a < end and first < b]
        for a, b in own:
            live.setdefault(commit.layer, []).append(reduce(lambda x, y: x & ~y, [(label >= c) & (label < d) for c, d in over], (label >= a) & (label < b)))
    parts = [read_report(spark, f"{path}/{layer}", schema).where(reduce(lambda x, y: x | y, minutes)) for layer, minutes in live.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
