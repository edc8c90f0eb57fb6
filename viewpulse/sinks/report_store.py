"""Parquet outputs: the partitioned report folder, the quarantine and keyed messages.

Report layout: ``<folder>/network_id_part=<n>/minute_timestamp_part=<yyyy-MM-dd-HH-mm>/``.
Both keys are also kept inside the data files (``network_id`` and
``minute_timestamp``), so a file read alone is still complete.  Readers that
filter on the ``*_part`` columns read only the matching directories.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from viewpulse.functions import payload as P
from viewpulse.operators.report import with_partition_keys
from viewpulse.session import settings

PARTITION_KEYS = ("network_id_part", "minute_timestamp_part")

# Schema of the report folder, partition columns included.  Giving it to the
# reader fixes the partition column types: the label stays text, never a date.
REPORT_FOLDER_SCHEMA = StructType(
    [
        StructField("campaign_id", IntegerType()),
        StructField("network_id", IntegerType()),
        StructField("minute_timestamp", TimestampType()),
        StructField("avg_duration", DoubleType()),
        StructField("total_count", LongType()),
        StructField("network_id_part", IntegerType()),
        StructField("minute_timestamp_part", StringType()),
    ]
)


def by_partition_keys(keyed: DataFrame) -> DataFrame:
    """Cluster report rows on the partition keys over every core of the cluster.

    Each task then writes whole partition directories, one file each.  The
    task count is fixed rather than left to adaptive coalescing, which would
    pack a small report into one task writing every directory in turn.
    """
    tasks = keyed.sparkSession.sparkContext.defaultParallelism
    return keyed.repartition(tasks, *PARTITION_KEYS)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "append") -> None:
    """Append rejected rows, with their reason, to an unpartitioned Parquet folder."""
    rejects.write.mode(mode).parquet(path)


def write_partitions(keyed: DataFrame, path: str, name: str = "report") -> None:
    """Write report rows with their partition keys below ``path``, one file ``<name>.parquet`` in each directory.

    A report has a small file for every network and minute, so it takes as long as
    its files cost.  On a mounted folder Spark's own writer starts several
    processes per file to set permissions; Arrow writes the same file without.
    A file is moved into place when complete, so a repeated task replaces its files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs, parquet

        store, root = fs.FileSystem.from_uri(path)
        attempt = f".{name}.{TaskContext.get().taskAttemptId()}"
        current = folder = writer = None
        files = 0

        def finish() -> None:
            if writer is not None:
                writer.close()
                store.move(f"{folder}/{attempt}", f"{folder}/{name}.parquet")

        for batch in batches:
            rows = batch.drop_columns(list(PARTITION_KEYS))
            at = 0
            for keys, same in groupby(zip(*(batch.column(key).to_pylist() for key in PARTITION_KEYS), strict=True)):
                n = sum(1 for _ in same)
                if keys != current:
                    finish()
                    labels = ("__HIVE_DEFAULT_PARTITION__" if value is None else value for value in keys)
                    current, folder = keys, "/".join([root, *(f"{key}={label}" for key, label in zip(PARTITION_KEYS, labels, strict=True))])
                    store.create_dir(folder, recursive=True)
                    writer = parquet.ParquetWriter(f"{folder}/{attempt}", rows.schema, filesystem=store, store_schema=False)
                    files += 1
                writer.write_batch(rows.slice(at, n))
                at += n
        finish()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    by_partition_keys(keyed).sortWithinPartitions(*PARTITION_KEYS).mapInArrow(write, "files long").write.format("noop").mode("overwrite").save()


def write_report(report: DataFrame, path: str) -> None:
    """Write a report to a new folder as Parquet partitioned by network and minute label.

    Rows are first clustered on the two partition keys, so each directory is
    written by one task as one file instead of one file per task.
    """
    make_folder(path)
    write_partitions(with_partition_keys(report), path)


def make_folder(path: str, may_exist: bool = False) -> None:
    """Make a report's folder first, so that a report without rows can be read too."""
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(path)
    if not may_exist and store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    store.create_dir(root, recursive=True)


def read_report(spark: SparkSession, path: str, schema: StructType = REPORT_FOLDER_SCHEMA) -> DataFrame:
    """Read a report folder with partition discovery and fixed column types.

    Directories are listed by one task per core; by default each would be a task
    of its own, which takes far longer than listing it.
    """
    tasks = str(spark.sparkContext.defaultParallelism)
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}):
        return spark.read.schema(schema).parquet(path)


def _utc(ts: datetime) -> datetime:
    """An instant as an aware UTC datetime; naive datetimes are read as UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def minute_label_at_or_after(ts: datetime) -> str:
    """Label of the first UTC minute that starts at or after ``ts``."""
    t = _utc(ts)
    floor = t.replace(second=0, microsecond=0)
    if floor < t:
        floor += timedelta(minutes=1)
    return floor.strftime("%Y-%m-%d-%H-%M")


def slice_report(spark: SparkSession, path: str, network_id: int, start: datetime, end: datetime) -> DataFrame:
    """One network's report rows for minutes in ``[start, end)``.

    Only the network's own directory is listed, and labels sort like the minutes
    they name, so only the selected minutes are read.  A network without a
    report has no rows.
    """
    reader = spark.read.schema(REPORT_FOLDER_SCHEMA).option("basePath", path)
    try:
        report = reader.parquet(f"{path}/network_id_part={network_id}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        report = spark.createDataFrame([], REPORT_FOLDER_SCHEMA)
    return report.filter(
        (F.col("minute_timestamp_part") >= F.lit(minute_label_at_or_after(start)))
        & (F.col("minute_timestamp_part") < F.lit(minute_label_at_or_after(end)))
    )


def overwrite_report_range(report: DataFrame, path: str, start: datetime, end: datetime) -> None:
    """Replace the report's minute partitions in ``[start, end)`` with ``report``'s rows.

    Uses dynamic partition overwrite: only partitions present in the new
    rows are replaced (a recomputation from all views fills every minute that
    had views), and partitions outside the range are untouched.  New files are
    staged first, so a run that fails before the commit changes nothing.  The
    commit replaces whole partitions one after another: after a stop in that
    phase a partition is old, new or missing, never partial, and running the
    backfill again completes it.
    """
    in_range = (F.col("minute_timestamp") >= F.lit(_utc(start))) & (F.col("minute_timestamp") < F.lit(_utc(end)))
    keyed = with_partition_keys(report.filter(in_range))
    (
        by_partition_keys(keyed)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_KEYS)
        .parquet(path)
    )


def compact_report(spark: SparkSession, path: str, compacted: str) -> None:
    """Write the report folder anew to ``compacted``, with one file in each partition directory.

    The old folder stays as it is, so a run that stops midway loses or doubles
    nothing, and folders written by a stream, whose log lists their files, stay
    readable.  Readers move to the new folder once this returns.
    """
    make_folder(compacted)
    write_partitions(read_report(spark, path), compacted)


def keyed_messages(views: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode views as keyed messages: ``msg_key`` is the view id, ``value`` the
    view as JSON with ISO-8601 UTC timestamps to the microsecond."""
    body = F.to_json(
        F.struct(
            "view_id",
            P.utc_iso_micros(F.col("start_timestamp")).alias("start_timestamp"),
            P.utc_iso_micros(F.col("end_timestamp")).alias("end_timestamp"),
            "banner_id",
            "campaign_id",
            "network_id",
        )
    )
    return views.select(*keep, F.col("view_id").alias("msg_key"), body.alias("value"))


def publish_files(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write keyed messages as JSON-line files of ``{"key": .., "value": ..}``; other columns travel along."""
    messages.withColumnRenamed("msg_key", "key").write.mode(mode).json(path)


def read_published_files(spark: SparkSession, path: str, keep: str = "") -> DataFrame:
    """Keyed messages from files of :func:`publish_files`; ``keep`` is the schema of columns that travelled along."""
    written = spark.read.schema(", ".join(filter(None, (keep, "key string", "value string")))).json(path)
    return written.withColumnRenamed("key", "msg_key")


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send keyed messages to a topic (needs the Kafka connector)."""
    (
        messages.select(F.col("msg_key").alias("key"), "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


__all__ = [
    "PARTITION_KEYS",
    "REPORT_FOLDER_SCHEMA",
    "write_quarantine",
    "make_folder",
    "write_partitions",
    "write_report",
    "read_report",
    "slice_report",
    "overwrite_report_range",
    "compact_report",
    "keyed_messages",
    "publish_files",
    "read_published_files",
    "publish_kafka",
    "minute_label_at_or_after",
]
