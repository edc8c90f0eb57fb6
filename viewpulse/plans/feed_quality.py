"""Jobs that validate the landed view feed and report on its quality.

Each job takes the Spark session and the folder holding the landed tables
(``view_messages.parquet``, ``view_log_lines.parquet``, ``campaigns.parquet``)
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions import payload as P
from viewpulse.operators import audit as A
from viewpulse.operators import classify as C
from viewpulse.operators.lateness import topic_lateness
from viewpulse.plans import common
from viewpulse.plans.common import LINE_POSITION, MESSAGE_POSITION


def view_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed message with its reject reason (null for a valid view)."""
    return common.classified_messages(spark, folder).select(*MESSAGE_POSITION, "reject_reason")


def strict_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed message classified under the strict preset (network_id required)."""
    return common.classified_messages(spark, folder, P.STRICT_REQUIRED).select(*MESSAGE_POSITION, "reject_reason")


def lines_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the landed files with its reject reason."""
    return common.classified_lines(spark, folder).select(*LINE_POSITION, "reject_reason")


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Landed messages with key and body decoded from UTF-8 (invalid bytes become U+FFFD)."""
    m = common.messages(spark, folder)
    return m.select(
        *MESSAGE_POSITION,
        "broker_time",
        P.decode_utf8(F.col("msg_key")).alias("msg_key"),
        P.decode_utf8(F.col("value")).alias("value"),
    )


def unparseable_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose body is empty or cannot be read as a JSON object."""
    c = common.classified_messages(spark, folder)
    bad = F.col("reject_reason").isin(P.EMPTY_PAYLOAD, P.MALFORMED_JSON)
    return c.filter(bad).select(*MESSAGE_POSITION, P.decode_utf8(F.col("value")).alias("value"))


def missing_field_views(spark: SparkSession, folder: str) -> DataFrame:
    """Object bodies lacking required fields, naming every field that is missing."""
    return A.missing_fields(A.inspect(common.messages(spark, folder)), MESSAGE_POSITION)


def wrong_type_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each field of an object body that holds a value of the wrong type."""
    return A.wrong_type_fields(A.inspect(common.messages(spark, folder)), MESSAGE_POSITION)


def bad_timestamp_views(spark: SparkSession, folder: str) -> DataFrame:
    """Messages rejected for an unreadable timestamp, per offending field."""
    return A.bad_timestamp_fields(A.inspect(common.messages(spark, folder)), MESSAGE_POSITION)


def unknown_body_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level body keys outside the view schema, counted by messages holding them."""
    return A.unknown_keys(A.inspect(common.messages(spark, folder)))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per broker-arrival hour and reason."""
    c = C.rejected(common.classified_messages(spark, folder))
    return (
        c.groupBy(F.window("broker_time", "1 hour").start.alias("arrival_hour"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def _outcomes(classified: DataFrame, source: str) -> DataFrame:
    return (
        classified.groupBy(F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(source).alias("source"), "outcome", "rows")
    )


def classification_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per outcome for both landing channels; valid plus rejected equals rows read."""
    topic = _outcomes(common.classified_messages(spark, folder), "topic")
    files = _outcomes(common.classified_lines(spark, folder), "files")
    return topic.unionByName(files)


def key_mismatch_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose key is missing or differs from the body's view id."""
    v = common.parsed_messages(spark, folder, "msg_key")
    return A.key_mismatches(v).select(*MESSAGE_POSITION, "msg_key", "view_id")


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies found more than once on the topic, with rows and distinct positions."""
    return A.repeated_bodies(common.messages(spark, folder))


def duplicate_view_ids(spark: SparkSession, folder: str) -> DataFrame:
    """View ids used by more than one valid message."""
    v = common.parsed_messages(spark, folder).select(*MESSAGE_POSITION, "view_id", "start_timestamp")
    return A.duplicate_view_ids(common.staged(spark, v, "duplicate_view_ids"))


def duplicate_campaign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign ids listed more than once in the dimension."""
    return A.duplicate_campaign_keys(common.campaigns(spark, folder))


def unknown_campaign_views(spark: SparkSession, folder: str) -> DataFrame:
    """Valid views per campaign id that the dimension lacks (dropped by the join)."""
    return A.unknown_campaigns(common.parsed_messages(spark, folder), common.campaigns(spark, folder))


def network_mismatch_views(spark: SparkSession, folder: str) -> DataFrame:
    """Joined views whose sent network differs from the campaign's network."""
    return A.network_mismatches(common.parsed_messages(spark, folder), common.campaigns(spark, folder))


def ingest_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid views per campaign and minute of broker arrival (no campaign join)."""
    v = common.parsed_messages(spark, folder, "broker_time")
    return v.groupBy("campaign_id", F.window("broker_time", "1 minute").start.alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("views")
    )


def offset_range_replay(
    spark: SparkSession, folder: str, since: datetime = datetime(2025, 3, 4, tzinfo=timezone.utc)
) -> DataFrame:
    """Replay the topic from a point in time: per partition, every message from
    the first offset whose broker time is at or after ``since``.

    The start offsets are one small aggregate with a row per topic partition.
    It is broadcast, so the messages are read once more and filtered without a
    shuffle.
    """
    m = common.messages(spark, folder)
    starts = (
        m.filter(F.col("broker_time") >= F.lit(since))
        .groupBy("topic_partition")
        .agg(F.min("topic_offset").alias("__start"))
    )
    replay = m.join(F.broadcast(starts), "topic_partition").filter(F.col("topic_offset") >= F.col("__start"))
    return replay.select(
        *MESSAGE_POSITION,
        "broker_time",
        P.decode_utf8(F.col("msg_key")).alias("msg_key"),
        P.decode_utf8(F.col("value")).alias("value"),
    )


def late_view_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How late each valid view reached the broker, against a 10-second
    watermark replayed over broker order."""
    c = common.classified_messages(spark, folder).select(
        *MESSAGE_POSITION, "broker_time", "reject_reason", "view_id", "start_timestamp"
    )
    audited = topic_lateness(common.staged(spark, c, "late_view_audit"), delay_seconds=10, window_seconds=60)
    return audited.select(*MESSAGE_POSITION, "view_id", "lag_seconds", "behind_watermark", "window_closed")


# DuckDB statements of the same jobs, over the landed tables registered as
# views under their names.  Tests compare each job with its statement.
_M = common.CLASSIFIED_MESSAGES_SQL
_L = common.CLASSIFIED_LINES_SQL

VIEW_CLASSIFICATION_SQL = f"SELECT topic_partition, topic_offset, reject_reason FROM ({_M})"

STRICT_REQUIRED_FIELDS_SQL = (
    f"SELECT topic_partition, topic_offset, reject_reason FROM ({common.CLASSIFIED_MESSAGES_STRICT_SQL})"
)

LINES_CLASSIFICATION_SQL = f"SELECT file_name, line_no, reject_reason FROM ({_L})"

REJECT_REASON_COUNTS_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', broker_time)) AS arrival_hour, reject_reason, count(*) AS messages
FROM ({_M}) WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

CLASSIFICATION_TOTALS_SQL = f"""
SELECT 'topic' AS source, coalesce(reject_reason, 'valid') AS outcome, count(*) AS rows FROM ({_M}) GROUP BY ALL
UNION ALL
SELECT 'files' AS source, coalesce(reject_reason, 'valid') AS outcome, count(*) AS rows FROM ({_L}) GROUP BY ALL
"""

MISSING_FIELD_VIEWS_SQL = f"""
SELECT topic_partition, topic_offset,
       concat_ws(',', {", ".join(f"CASE WHEN t_{f} IS NULL OR t_{f} = 'NULL' THEN '{f}' END" for f in P.DEFAULT_REQUIRED)}) AS missing
FROM ({_M})
WHERE status = 'object'
  AND ({" OR ".join(f"t_{f} IS NULL OR t_{f} = 'NULL'" for f in P.DEFAULT_REQUIRED)})
"""

WRONG_TYPE_FIELDS_SQL = f"""
WITH m AS ({_M}), fields AS (
  SELECT topic_partition, topic_offset, trimmed, unnest({list(P.VIEW_FIELDS)}) AS field, status,
         unnest([{", ".join(f"t_{f}" for f in P.VIEW_FIELDS)}]) AS t,
         unnest([{", ".join(f"s_{f}" for f in P.VIEW_FIELDS)}]) AS s
  FROM m WHERE status = 'object'
)
SELECT topic_partition, topic_offset, field, CAST(json_extract(trimmed, '$.' || field) AS VARCHAR) AS json_value
FROM fields
WHERE t IS NOT NULL AND t <> 'NULL' AND NOT CASE field
    WHEN 'view_id' THEN t IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    WHEN 'start_timestamp' THEN t = 'VARCHAR'
    WHEN 'end_timestamp' THEN t = 'VARCHAR'
    WHEN 'banner_id' THEN t = 'BIGINT' OR (t = 'UBIGINT' AND try_cast(s AS HUGEINT) <= 9223372036854775807)
    ELSE t IN ('BIGINT', 'UBIGINT') AND try_cast(s AS HUGEINT) BETWEEN -2147483648 AND 2147483647
  END
"""

BAD_TIMESTAMP_VIEWS_SQL = f"""
WITH m AS ({_M}), fields AS (
  SELECT topic_partition, topic_offset, unnest(['start_timestamp', 'end_timestamp']) AS field,
         unnest([s_start_timestamp, s_end_timestamp]) AS text
  FROM m WHERE reject_reason = 'bad_timestamp'
)
SELECT topic_partition, topic_offset, field, text FROM fields
WHERE NOT regexp_full_match(text, {common._SQL_TS})
   OR try_cast(CASE WHEN regexp_matches(text, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN text ELSE text || 'Z' END AS TIMESTAMPTZ) IS NULL
"""

UNKNOWN_BODY_KEYS_SQL = f"""
WITH k AS (SELECT unnest(json_keys(trimmed)) AS body_key FROM ({_M}) WHERE status = 'object')
SELECT body_key, count(*) AS messages FROM k
WHERE body_key NOT IN ({", ".join(f"'{f}'" for f in P.VIEW_FIELDS)}) GROUP BY ALL
"""

KEY_MISMATCH_MESSAGES_SQL = f"""
SELECT topic_partition, topic_offset, try(decode(msg_key)) AS msg_key, view_id
FROM ({_M})
WHERE reject_reason IS NULL AND (msg_key IS NULL OR try(decode(msg_key)) <> view_id)
"""

REPEATED_MESSAGES_SQL = """
SELECT value, count(*) AS rows, count(DISTINCT (topic_partition, topic_offset)) AS offsets
FROM view_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""

DUPLICATE_VIEW_IDS_SQL = f"""
SELECT view_id, count(*) AS rows, count(DISTINCT (topic_partition, topic_offset)) AS offsets,
       count(DISTINCT start_timestamp) AS starts
FROM ({_M}) WHERE reject_reason IS NULL GROUP BY view_id HAVING count(*) > 1
"""

DUPLICATE_CAMPAIGN_KEYS_SQL = """
SELECT campaign_id, count(*) AS rows, count(DISTINCT network_id) AS networks
FROM campaigns WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1
"""

UNKNOWN_CAMPAIGN_VIEWS_SQL = f"""
SELECT campaign_id, count(*) AS views FROM ({_M})
WHERE reject_reason IS NULL
  AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
GROUP BY campaign_id
"""

NETWORK_MISMATCH_VIEWS_SQL = f"""
SELECT v.campaign_id, c.network_id, v.network_id AS view_network_id, count(*) AS views
FROM ({_M}) v JOIN campaigns c ON v.campaign_id = c.campaign_id
WHERE v.reject_reason IS NULL AND c.network_id IS NOT NULL AND v.network_id IS NOT NULL
  AND c.network_id <> v.network_id
GROUP BY ALL
"""

INGEST_MINUTE_COUNTS_SQL = f"""
SELECT campaign_id, date_trunc('minute', timezone('UTC', broker_time)) AS arrival_minute, count(*) AS views
FROM ({_M}) WHERE reject_reason IS NULL GROUP BY ALL
"""

LATE_VIEW_AUDIT_SQL = f"""
WITH m AS ({_M}), w AS (
  SELECT *, max(CASE WHEN reject_reason IS NULL THEN start_timestamp END) OVER (
      ORDER BY broker_time, topic_partition, topic_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) - INTERVAL 10 SECOND AS wm
  FROM m
)
SELECT topic_partition, topic_offset, view_id,
       (epoch_us(timezone('UTC', broker_time)) - epoch_us(start_timestamp)) / 1e6 AS lag_seconds,
       coalesce(start_timestamp < wm, false) AS behind_watermark,
       coalesce(time_bucket(INTERVAL 1 MINUTE, start_timestamp) + INTERVAL 1 MINUTE <= wm, false) AS window_closed
FROM w WHERE reject_reason IS NULL
"""
