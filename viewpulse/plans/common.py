"""Inputs shared by the jobs: landed tables by folder, classified and parsed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewpulse.functions import payload as P
from viewpulse.operators import classify as C
from viewpulse.operators.enrich import views
from viewpulse.session import run_folder, use_utc
from viewpulse.sources.landed import (
    read_campaigns,
    read_view_log_lines,
    read_view_messages,
    table_path,
)

MESSAGE_POSITION = ("topic_partition", "topic_offset")
LINE_POSITION = ("file_name", "line_no")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_view_messages(spark, table_path(folder, "view_messages"))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_view_log_lines(spark, table_path(folder, "view_log_lines"))


def campaigns(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_campaigns(spark, table_path(folder, "campaigns"))


def classified_messages(
    spark: SparkSession, folder: str, required: Sequence[str] = P.DEFAULT_REQUIRED, **kwargs
) -> DataFrame:
    return C.classify(messages(spark, folder), "value", required, **kwargs)


def classified_lines(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    return C.classify(lines(spark, folder), "value", **kwargs)


def parsed_messages(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Valid topic messages as typed views, with their position."""
    return views(classified_messages(spark, folder), *MESSAGE_POSITION, *extra)


def parsed_lines(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Valid file lines as typed views, with their file and line."""
    return views(classified_lines(spark, folder), *LINE_POSITION, *extra)


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL, over tables registered under their names.
# Queries carry their own SQL built on these common table expressions; tests
# run both and compare.  JSON typing comes from DuckDB's own parser, so the
# SQL is an independent statement of the rules, not a translation of the
# Spark expressions.
# ---------------------------------------------------------------------------

_SQL_SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(65279)"
_SQL_TS = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?'"
_SQL_FIELDS = ("view_id", "start_timestamp", "end_timestamp", "banner_id", "campaign_id", "network_id")


def _sql_instant(text: str) -> str:
    zoned = f"CASE WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {text} ELSE {text} || 'Z' END"
    return (
        f"CASE WHEN regexp_full_match({text}, {_SQL_TS}) "
        f"THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END"
    )


def _sql_type_ok(f: str) -> str:
    t, s = f"t_{f}", f"s_{f}"
    if f == "view_id":
        return f"{t} IN ('VARCHAR', 'BIGINT', 'UBIGINT')"
    if f in ("start_timestamp", "end_timestamp"):
        return f"{t} = 'VARCHAR'"
    if f == "banner_id":
        return f"({t} = 'BIGINT' OR ({t} = 'UBIGINT' AND try_cast({s} AS HUGEINT) <= 9223372036854775807))"
    return f"({t} IN ('BIGINT', 'UBIGINT') AND try_cast({s} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"


def classified_sql(source: str, keep: Sequence[str], required: Sequence[str] = P.DEFAULT_REQUIRED, text_body: bool = False) -> str:
    """SQL of every source row with ``reject_reason`` and typed view fields.

    ``source`` is a table name; ``keep`` the columns carried along; the body
    column is ``value`` (bytes unless ``text_body``).
    """
    body = "value" if text_body else "try(decode(value))"
    keep_sql = ", ".join(keep)
    types = ",\n    ".join(
        f"CASE WHEN status = 'object' THEN json_type(trimmed, '$.{f}') END AS t_{f}" for f in _SQL_FIELDS
    )
    texts = ",\n    ".join(
        f"CASE WHEN status = 'object' THEN json_extract_string(trimmed, '$.{f}') END AS s_{f}" for f in _SQL_FIELDS
    )
    present = {f: f"(t_{f} IS NOT NULL AND t_{f} <> 'NULL')" for f in _SQL_FIELDS}
    wrong = " OR ".join(f"({present[f]} AND NOT {_sql_type_ok(f)})" for f in _SQL_FIELDS)
    missing = " OR ".join(f"NOT {present[f]}" for f in required)
    bad_ts = " OR ".join(f"{_sql_instant('s_' + f)} IS NULL" for f in ("start_timestamp", "end_timestamp"))
    ok = {f: f"({present[f]} AND {_sql_type_ok(f)})" for f in _SQL_FIELDS}
    return f"""
WITH src AS (
  SELECT {keep_sql}, value AS raw, {body} AS body FROM {source}
), trimmed_src AS (
  SELECT *, trim(body, {_SQL_SPACE}) AS trimmed FROM src
), status_src AS (
  SELECT *, CASE
      WHEN raw IS NULL OR trimmed = '' THEN 'empty'
      WHEN body IS NULL THEN 'malformed'
      WHEN json_valid(trimmed) AND json_type(trimmed) = 'OBJECT' THEN 'object'
      ELSE 'malformed' END AS status
  FROM trimmed_src
), fields AS (
  SELECT *,
    {types},
    {texts}
  FROM status_src
), classified AS (
  SELECT *, CASE
      WHEN status = 'empty' THEN 'empty_payload'
      WHEN status = 'malformed' THEN 'malformed_json'
      WHEN {wrong} THEN 'wrong_type'
      WHEN {missing} THEN 'missing_field'
      WHEN {bad_ts} THEN 'bad_timestamp'
    END AS reject_reason
  FROM fields
)
SELECT {keep_sql}, raw, body, trimmed, status, reject_reason,
  {", ".join(f"t_{f}, s_{f}" for f in _SQL_FIELDS)},
  CASE WHEN {ok['view_id']} THEN s_view_id END AS view_id,
  CASE WHEN {ok['start_timestamp']} THEN {_sql_instant('s_start_timestamp')} END AS start_timestamp,
  CASE WHEN {ok['end_timestamp']} THEN {_sql_instant('s_end_timestamp')} END AS end_timestamp,
  CASE WHEN {ok['banner_id']} THEN CAST(s_banner_id AS BIGINT) END AS banner_id,
  CASE WHEN {ok['campaign_id']} THEN CAST(s_campaign_id AS INTEGER) END AS campaign_id,
  CASE WHEN {ok['network_id']} THEN CAST(s_network_id AS INTEGER) END AS network_id
FROM classified
"""


MESSAGE_KEEP = ("topic_partition", "topic_offset", "broker_time", "msg_key")
LINE_KEEP = ("file_name", "line_no", "file_time")

# Every landed message / line with its reason and typed fields.
CLASSIFIED_MESSAGES_SQL = classified_sql("view_messages", MESSAGE_KEEP)
CLASSIFIED_MESSAGES_STRICT_SQL = classified_sql("view_messages", MESSAGE_KEEP, P.STRICT_REQUIRED)
CLASSIFIED_LINES_SQL = classified_sql("view_log_lines", LINE_KEEP, text_body=True)

# Campaign-joined minute report over a relation named views.
VIEW_DURATION_SQL = "CAST(epoch(date_trunc('second', end_timestamp)) - epoch(date_trunc('second', start_timestamp)) AS DOUBLE)"


def report_sql(views_sql: str, window: str = "minute", time_name: str = "minute_timestamp", network: str = "c.network_id") -> str:
    """Report over any SQL of typed views, joined to campaigns."""
    return f"""
WITH views AS ({views_sql})
SELECT v.campaign_id, {network} AS network_id,
       time_bucket(INTERVAL 1 {window}, v.start_timestamp) AS {time_name},
       avg({VIEW_DURATION_SQL.replace('end_timestamp', 'v.end_timestamp').replace('start_timestamp', 'v.start_timestamp')}) AS avg_duration,
       count(v.view_id) AS total_count
FROM views v JOIN campaigns c ON v.campaign_id = c.campaign_id
GROUP BY ALL
"""


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder below the checkpoint root and read it back.

    Jobs that use the same parsed rows in several branches read this table
    instead: the JSON is parsed once, and the lineage is cut, so a lost
    executor later recomputes from the table rather than from the raw feed.
    """
    path = f"{run_folder(spark, job)}/staged"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
