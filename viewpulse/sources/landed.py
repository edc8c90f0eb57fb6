"""Readers for the landed view logs and the campaign dimension.

Two channels land view logs:

* the topic, landed as a table of messages (``topic_partition``,
  ``topic_offset``, ``msg_key``, ``value`` bytes, ``broker_time``);
* the file channel: JSON-line files, one row per line (``file_name``,
  ``line_no``, ``value`` text, ``file_time``).

The campaign dimension is a small hand-kept table (``network_id``,
``campaign_id``, ``campaign_name``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("topic_offset", LongType()),
        StructField("msg_key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("broker_time", TimestampType()),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
        StructField("file_time", TimestampType()),
    ]
)

CAMPAIGN_SCHEMA = StructType(
    [
        StructField("network_id", IntegerType()),
        StructField("campaign_id", IntegerType()),
        StructField("campaign_name", StringType()),
    ]
)



def lines_of(text: Column) -> Column:
    """The lines of a file's text: split on line feeds, without the empty
    piece after a final line feed; an empty file has no lines."""
    body = F.regexp_replace(text, r"\n$", "")
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n"))

def table_path(folder: str, name: str) -> str:
    """Path of a landed table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_view_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed topic: one row per message, repeats kept."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_view_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the landed JSON-line files, one row per line."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """The campaign dimension as stored (Parquet), read by column name."""
    return spark.read.parquet(path).select(
        F.col("network_id").cast("int"), F.col("campaign_id").cast("int"), F.col("campaign_name").cast("string")
    )


# CSV options that keep every name exactly: no trimming, RFC 4180 quote
# doubling, empty string distinct from null, names may hold line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


# A quoted empty field ("") is an empty name, an unquoted empty field a null.
# The reader marks quoted empties with this text (no name holds NUL
# characters) and turns it back into "" after parsing.
_EMPTY_MARK = "\u0000empty\u0000"


def write_campaigns_csv(campaigns: DataFrame, path: str, columns: list[str]) -> None:
    """Write the dimension as header CSV with the given column order."""
    campaigns.select(*columns).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_campaigns_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV of campaigns in any column order.

    Columns are picked by header name and ids cast to int, so files that
    order their columns differently read the same.  No schema is imposed on
    the file itself, which would bind columns by position.
    """
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    name = F.col("campaign_name").cast("string")
    return raw.select(
        F.col("network_id").try_cast("int").alias("network_id"),
        F.col("campaign_id").try_cast("int").alias("campaign_id"),
        F.when(name == F.lit(_EMPTY_MARK), F.lit("")).otherwise(name).alias("campaign_name"),
    )


def read_landed_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-line files from a landing folder as (file_name, line_no, value, file_time).

    Each landed file is small (one writer, five minutes), so a file is read
    whole and split into numbered lines; files are spread over tasks.
    ``file_time`` is the file's modification time.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("path").alias("file_name"),
            F.col("modificationTime").alias("file_time"),
            F.col("content").cast("string").alias("text"),
        )
    )
    lines = files.select(
        "file_name",
        "file_time",
        F.posexplode(lines_of(F.col("text"))).alias("pos", "value"),
    )
    return lines.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value", "file_time"
    )


def parquet_stream(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """A Parquet table as a file stream; new files under it arrive as new rows.

    ``path`` may be a folder of files or a single file; a single file is
    watched through its folder with a file-name filter.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).options(**options)
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def kafka_view_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
) -> DataFrame:
    """The live view topic as a stream, in the landed-message layout.

    ``min_partitions`` splits the offset ranges of each trigger over at least
    that many tasks, so parsing keeps every core busy without a shuffle of
    the raw bodies.  Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("broker_time"),
    )
