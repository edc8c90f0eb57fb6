"""Jobs on the partitioned report folder: write, slice, backfill and compact."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import classify as C
from viewpulse.operators.enrich import views
from viewpulse.operators.report import with_partition_keys
from viewpulse.plans import common, view_reports
from viewpulse.plans.view_reports import minute_report_of
from viewpulse.session import run_folder
from viewpulse.sinks import report_store as S
from viewpulse.sinks.report_layers import add_layer, read_layers

FOLDER_COLUMNS = [f.name for f in S.REPORT_FOLDER_SCHEMA.fields]


def _minute_report(spark: SparkSession, folder: str, messages: DataFrame | None = None) -> DataFrame:
    m = messages if messages is not None else common.messages(spark, folder)
    return minute_report_of(views(C.classify(m, "value")), common.campaigns(spark, folder))


def partitioned_report_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the minute report partitioned by network and minute label, and read it back."""
    out = f"{run_folder(spark, 'partitioned_report_write')}/report"
    S.write_report(_minute_report(spark, folder), out)
    return S.read_report(spark, out).select(*FOLDER_COLUMNS)


def report_network_slice(
    spark: SparkSession,
    folder: str,
    network_id: int = 3,
    start: datetime = datetime(2025, 3, 3, 12, tzinfo=timezone.utc),
    end: datetime = datetime(2025, 3, 3, 18, tzinfo=timezone.utc),
) -> DataFrame:
    """Write the report folder, then read one network's minutes in ``[start, end)``
    from it; only the matching partition directories are read."""
    out = f"{run_folder(spark, 'report_network_slice')}/report"
    S.write_report(_minute_report(spark, folder), out)
    return S.slice_report(spark, out, network_id, start, end).select(*FOLDER_COLUMNS)


def backfill_report_overwrite(
    spark: SparkSession,
    folder: str,
    arrived_by: datetime = datetime(2025, 3, 3, 9, tzinfo=timezone.utc),
    start: datetime = datetime(2025, 3, 3, 6, tzinfo=timezone.utc),
    end: datetime = datetime(2025, 3, 3, 9, tzinfo=timezone.utc),
) -> DataFrame:
    """Backfill a minute range of the report from all views, late ones included.

    First the report is written from the messages that had reached the broker
    by ``arrived_by``; then the minutes in ``[start, end)`` are recomputed from
    all messages and replace the old ones in one step, so that no reader ever
    finds the range half done.  Running the backfill twice gives the same report.
    """
    out = f"{run_folder(spark, 'backfill_report_overwrite')}/report"
    messages = common.messages(spark, folder)
    early = messages.filter(F.col("broker_time") < F.lit(arrived_by))
    add_layer(_minute_report(spark, folder, early), out)
    add_layer(_minute_report(spark, folder, messages), out, start, end)
    return read_layers(spark, out).select(*FOLDER_COLUMNS)


def report_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report folder as several small files per partition, compact it
    so that each partition directory holds one file, and read the compacted folder."""
    run = run_folder(spark, "report_compaction")
    out = f"{run}/report"
    _minute_report(spark, folder).write.mode("errorifexists").parquet(f"{run}/computed")
    report = spark.read.parquet(f"{run}/computed")
    # An append-style folder: a second write adds files to the same partitions,
    # as a stream would over successive triggers.
    half = F.abs(F.hash("campaign_id")) % 2
    S.write_report(report.where(half == 0), out)
    S.write_partitions(with_partition_keys(report.where(half == 1)), out, "added")
    compacted = f"{run}/compacted"
    S.compact_report(spark, out, compacted)
    return S.read_report(spark, compacted).select(*FOLDER_COLUMNS)


# DuckDB statements of the same jobs.
_REPORT = view_reports.BATCH_MINUTE_REPORT_SQL
_FOLDER = f"""
SELECT campaign_id, network_id, minute_timestamp, avg_duration, total_count,
       network_id AS network_id_part, strftime(minute_timestamp, '%Y-%m-%d-%H-%M') AS minute_timestamp_part
FROM ({_REPORT})
"""

PARTITIONED_REPORT_WRITE_SQL = _FOLDER

REPORT_COMPACTION_SQL = _FOLDER

REPORT_NETWORK_SLICE_SQL = f"""
SELECT * FROM ({_FOLDER})
WHERE network_id = 3 AND minute_timestamp >= TIMESTAMP '2025-03-03 12:00:00'
  AND minute_timestamp < TIMESTAMP '2025-03-03 18:00:00'
"""

_EARLY = common.report_sql(
    f"SELECT * FROM ({common.CLASSIFIED_MESSAGES_SQL}) WHERE reject_reason IS NULL "
    "AND timezone('UTC', broker_time) < TIMESTAMP '2025-03-03 09:00:00'"
)
_IN_RANGE = "minute_timestamp >= TIMESTAMP '2025-03-03 06:00:00' AND minute_timestamp < TIMESTAMP '2025-03-03 09:00:00'"

BACKFILL_REPORT_OVERWRITE_SQL = f"""
WITH early AS ({_EARLY}), full_report AS ({_REPORT}), merged AS (
  SELECT * FROM early WHERE NOT ({_IN_RANGE})
  UNION ALL
  SELECT * FROM full_report WHERE {_IN_RANGE}
)
SELECT campaign_id, network_id, minute_timestamp, avg_duration, total_count,
       network_id AS network_id_part, strftime(minute_timestamp, '%Y-%m-%d-%H-%M') AS minute_timestamp_part
FROM merged
"""
