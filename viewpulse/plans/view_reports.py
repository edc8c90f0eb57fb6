"""Batch jobs that parse views and build the view reports.

The minute report answers: for each ad network, campaign and minute, how many
banner views started and how long did they last on average?  Views are the
valid messages; each joins the campaign dimension (which gives the network),
and groups by the UTC minute its view started in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions import payload as P
from viewpulse.operators import classify as C
from viewpulse.operators.enrich import enrich, views, with_duration
from viewpulse.operators.report import REPORT_COLUMNS, window_report
from viewpulse.plans import common
from viewpulse.plans.common import LINE_POSITION, MESSAGE_POSITION
from viewpulse.session import run_folder
from viewpulse.sinks import report_store as S
from viewpulse.sources.landed import read_campaigns_csv, write_campaigns_csv
from viewpulse.sources.synthetic import views_at

VIEW_COLUMNS = C.TYPED_VIEW_COLUMNS


def parsed_views(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic messages as typed, flat views with UTC instants."""
    return common.parsed_messages(spark, folder)


def view_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid view's duration: whole end second minus whole start second."""
    v = with_duration(common.parsed_messages(spark, folder), "duration")
    return v.select(*MESSAGE_POSITION, "view_id", "duration")


def negative_duration_views(spark: SparkSession, folder: str) -> DataFrame:
    """Valid views that end before they start; the report keeps and averages them."""
    v = with_duration(common.parsed_messages(spark, folder), "duration")
    return v.filter(F.col("duration") < 0).select(
        *MESSAGE_POSITION, "view_id", "start_timestamp", "end_timestamp", "duration"
    )


def enriched_views(spark: SparkSession, folder: str) -> DataFrame:
    """Valid views joined to their campaigns, network from the campaign, with duration."""
    e = enrich(common.parsed_messages(spark, folder), common.campaigns(spark, folder))
    return e.select(*MESSAGE_POSITION, *VIEW_COLUMNS, "view_duration")


def hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The view report with one-hour windows."""
    e = enrich(common.parsed_messages(spark, folder), common.campaigns(spark, folder))
    return window_report(e, "1 hour", out_column="hour_timestamp")


def report_event_network(spark: SparkSession, folder: str) -> DataFrame:
    """The minute report grouped by the network each view sent, not the campaign's."""
    e = enrich(common.parsed_messages(spark, folder), common.campaigns(spark, folder), network_from="event")
    return window_report(e)


def minute_report_of(views_df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Minute report of any set of typed views."""
    return window_report(enrich(views_df, campaigns))


def json_lines_read(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the landed files as typed views, with file and line."""
    return common.parsed_lines(spark, folder)


def typed_view_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON-object line with typed fields; unreadable or wrongly typed fields are null."""
    c = common.classified_lines(spark, folder)
    objects = c.filter(~F.col("reject_reason").isin(P.EMPTY_PAYLOAD, P.MALFORMED_JSON) | F.col("reject_reason").isNull())
    return objects.select(*LINE_POSITION, *VIEW_COLUMNS)


def lines_minute_report(spark: SparkSession, folder: str) -> DataFrame:
    """Minute report over the valid lines of the landed files."""
    return minute_report_of(common.parsed_lines(spark, folder), common.campaigns(spark, folder))


def all_channels_views(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic messages and valid file lines together, repeats included."""
    return common.parsed_messages(spark, folder).select(*VIEW_COLUMNS).unionByName(
        common.parsed_lines(spark, folder).select(*VIEW_COLUMNS)
    )


def all_channels_minute_report(spark: SparkSession, folder: str) -> DataFrame:
    """Minute report over valid topic messages and valid file lines together."""
    return minute_report_of(all_channels_views(spark, folder), common.campaigns(spark, folder))


def campaign_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Every campaign row with its number of views, their mean duration and first and last start.

    Campaigns without views are kept.  Views are summed per campaign before the join.
    """
    delivered = (
        with_duration(all_channels_views(spark, folder))
        .groupBy(F.col("campaign_id").alias("of"))
        .agg(
            F.count("*").alias("views"),
            F.avg("view_duration").alias("avg_duration"),
            F.min("start_timestamp").alias("first_start"),
            F.max("start_timestamp").alias("last_start"),
        )
    )
    joined = common.campaigns(spark, folder).join(delivered, F.col("campaign_id") == F.col("of"), "left")
    views_or_none = F.coalesce("views", F.lit(0).cast("long")).alias("views")
    return joined.select("network_id", "campaign_id", "campaign_name", views_or_none, "avg_duration", "first_start", "last_start")


def synthetic_view_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Invent a view for every landed message, publish them as keyed messages in a new
    run folder, and return what was published, once every message has proved valid."""
    out = f"{run_folder(spark, 'synthetic_view_feed')}/messages"
    S.publish_files(S.keyed_messages(views_at(common.messages(spark, folder), common.campaigns(spark, folder))), out)
    read = C.classify(S.read_published_files(spark, out), "value").select("msg_key", "reject_reason", *VIEW_COLUMNS)
    published = common.staged(spark, read, "published_views")
    if not C.rejected(published).isEmpty():
        raise ValueError(f"published messages in {out} are not all valid views")
    return views(published, "msg_key").drop("network_id")


def run_batch_report(
    spark: SparkSession,
    messages: DataFrame,
    campaigns: DataFrame,
    out: str,
) -> dict[str, str]:
    """The batch report job over landed messages.

    1. Classify every message once and write the result to ``out/classified``:
       rejects keep their decoded body and ``parsed_value``, valid rows their
       typed view.  This cuts the lineage: both outputs read the written table,
       and a lost executor later never forces a reparse.
    2. Write rejects with their reason to the quarantine ``out/quarantine``.
    3. Join valid views to campaigns and aggregate per minute once, into the
       plain table ``out/minutes``, and write that to ``out/report``,
       partitioned by network and minute label.

    Returns the four folders.
    """
    paths = {name: f"{out}/{name}" for name in ("classified", "quarantine", "minutes", "report")}
    classified = C.classify(messages, "value", with_parsed_value=True)
    is_reject = F.col("reject_reason").isNotNull()
    staged = classified.select(
        *MESSAGE_POSITION,
        "reject_reason",
        F.when(is_reject, P.decode_utf8(F.col("value"))).alias("value"),
        F.when(is_reject, F.col("parsed_value")).alias("parsed_value"),
        *VIEW_COLUMNS,
    )
    staged.write.mode("errorifexists").parquet(paths["classified"])
    written = spark.read.parquet(paths["classified"])
    S.write_quarantine(
        C.rejected(written).select(*MESSAGE_POSITION, "value", "parsed_value", "reject_reason"),
        paths["quarantine"],
        mode="errorifexists",
    )
    minute_report_of(C.valid(written).select(*VIEW_COLUMNS), campaigns).write.parquet(paths["minutes"])
    S.write_report(spark.read.parquet(paths["minutes"]), paths["report"])
    return paths


def batch_minute_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch report job into a new run folder and return the report it wrote."""
    out = run_folder(spark, "batch_minute_report")
    campaigns = common.campaigns(spark, folder)
    paths = run_batch_report(spark, common.messages(spark, folder), campaigns, out)
    # The rows of the report folder, without listing its many small partition directories.
    return spark.read.parquet(paths["minutes"]).select(*REPORT_COLUMNS)


def lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected file line, with file, line and reason, to a Parquet
    quarantine in a new run folder, and return what was written."""
    out = f"{run_folder(spark, 'lines_quarantine')}/quarantine"
    rejects = C.rejected(common.classified_lines(spark, folder)).select(*LINE_POSITION, "value", "reject_reason")
    S.write_quarantine(rejects, out, mode="errorifexists")
    return spark.read.parquet(out)


def keyed_view_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each valid view as a keyed JSON message (key: view id) to files in a new run folder, and return what was written."""
    out = f"{run_folder(spark, 'keyed_view_messages')}/messages"
    S.publish_files(S.keyed_messages(common.parsed_messages(spark, folder), keep=MESSAGE_POSITION), out)
    return S.read_published_files(spark, out, "topic_partition int, topic_offset bigint")


def json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode parsed views as JSON bodies, then classify and parse them again.

    Every body must be valid, and the output must equal the parsed views.
    """
    encoded = S.keyed_messages(common.parsed_messages(spark, folder), keep=MESSAGE_POSITION)
    return views(C.classify(encoded, "value"), *MESSAGE_POSITION)


def replay_quarantine(spark: SparkSession, quarantine: str, report_input: str, remaining: str) -> None:
    """Classify quarantined messages again under the default rules.

    Views that are valid now are appended to ``report_input``; all other rows go
    to the new quarantine folder ``remaining`` as they were.  Only a missing field
    can be forgiven: the quarantine holds decoded text, in which a body that was
    not UTF-8 may look sound.
    """
    rows = spark.read.parquet(quarantine).withColumnRenamed("reject_reason", "first_reason")
    again = common.staged(spark, C.classify(rows, "value"), "replayed")
    recovered = (F.col("first_reason") == P.MISSING_FIELD) & F.col("reject_reason").isNull()
    again.where(recovered).select(*MESSAGE_POSITION, *VIEW_COLUMNS).write.mode("append").parquet(report_input)
    rest = again.where(~recovered).select(*MESSAGE_POSITION, "value", F.col("first_reason").alias("reject_reason"))
    S.write_quarantine(rest, remaining, mode="errorifexists")


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages under the strict preset (network_id required), replay
    them under the default rules, and return the views appended to the report input."""
    out = run_folder(spark, "quarantine_replay")
    strict = C.rejected(common.classified_messages(spark, folder, P.STRICT_REQUIRED))
    quarantined = strict.select(*MESSAGE_POSITION, P.decode_utf8(F.col("value")).alias("value"), "reject_reason")
    S.write_quarantine(quarantined, f"{out}/quarantine", mode="errorifexists")
    replay_quarantine(spark, f"{out}/quarantine", f"{out}/report_input", f"{out}/remaining")
    return spark.read.parquet(f"{out}/report_input")


def campaign_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the campaign dimension as header CSV in two column orders and read
    both back by header name."""
    campaigns = common.campaigns(spark, folder)
    out = run_folder(spark, "campaign_csv_roundtrip")
    layouts = {
        "network_first": ["network_id", "campaign_id", "campaign_name"],
        "campaign_first": ["campaign_id", "campaign_name", "network_id"],
    }
    parts = []
    for layout, columns in layouts.items():
        path = f"{out}/{layout}"
        write_campaigns_csv(campaigns, path, columns)
        back = read_campaigns_csv(spark, path)
        parts.append(back.select(F.lit(layout).alias("layout"), "network_id", "campaign_id", "campaign_name"))
    return parts[0].unionByName(parts[1])


# DuckDB statements of the same jobs, over the landed tables registered as
# views under their names.  Tests compare each job with its statement.
_M = common.CLASSIFIED_MESSAGES_SQL
_L = common.CLASSIFIED_LINES_SQL
_VIEWS = "view_id, start_timestamp, end_timestamp, banner_id, campaign_id, network_id"
_VALID_MESSAGES = f"SELECT topic_partition, topic_offset, {_VIEWS} FROM ({_M}) WHERE reject_reason IS NULL"
_VALID_LINES = f"SELECT file_name, line_no, {_VIEWS} FROM ({_L}) WHERE reject_reason IS NULL"

PARSED_VIEWS_SQL = _VALID_MESSAGES

JSON_ROUNDTRIP_SQL = _VALID_MESSAGES

VIEW_DURATIONS_SQL = f"SELECT topic_partition, topic_offset, view_id, {common.VIEW_DURATION_SQL} AS duration FROM ({_VALID_MESSAGES})"

NEGATIVE_DURATION_VIEWS_SQL = f"""
SELECT topic_partition, topic_offset, view_id, start_timestamp, end_timestamp, {common.VIEW_DURATION_SQL} AS duration
FROM ({_VALID_MESSAGES}) WHERE {common.VIEW_DURATION_SQL} < 0
"""

ENRICHED_VIEWS_SQL = f"""
SELECT v.topic_partition, v.topic_offset, v.view_id, v.start_timestamp, v.end_timestamp, v.banner_id,
       v.campaign_id, c.network_id, {common.VIEW_DURATION_SQL.replace('end_timestamp', 'v.end_timestamp').replace('start_timestamp', 'v.start_timestamp')} AS view_duration
FROM ({_VALID_MESSAGES}) v JOIN campaigns c ON v.campaign_id = c.campaign_id
"""

BATCH_MINUTE_REPORT_SQL = common.report_sql(_VALID_MESSAGES)

HOURLY_REPORT_SQL = common.report_sql(_VALID_MESSAGES, "hour", "hour_timestamp")

REPORT_EVENT_NETWORK_SQL = common.report_sql(_VALID_MESSAGES, network="v.network_id")

JSON_LINES_READ_SQL = _VALID_LINES

TYPED_VIEW_PARSE_SQL = f"SELECT file_name, line_no, {_VIEWS} FROM ({_L}) WHERE status = 'object'"

LINES_MINUTE_REPORT_SQL = common.report_sql(_VALID_LINES)

_ALL_VIEWS = f"SELECT {_VIEWS} FROM ({_VALID_MESSAGES}) UNION ALL SELECT {_VIEWS} FROM ({_VALID_LINES})"

ALL_CHANNELS_MINUTE_REPORT_SQL = common.report_sql(_ALL_VIEWS)

CAMPAIGN_DELIVERY_SQL = f"""
WITH v AS (
  SELECT campaign_id, count(*) AS views, avg({common.VIEW_DURATION_SQL}) AS avg_duration,
         min(start_timestamp) AS first_start, max(start_timestamp) AS last_start
  FROM ({_ALL_VIEWS}) GROUP BY campaign_id
)
SELECT c.network_id, c.campaign_id, c.campaign_name, coalesce(views, 0) AS views, avg_duration, first_start, last_start
FROM campaigns c LEFT JOIN v ON c.campaign_id = v.campaign_id
"""

LINES_QUARANTINE_SQL = f"SELECT file_name, line_no, raw AS value, reject_reason FROM ({_L}) WHERE reject_reason IS NOT NULL"

QUARANTINE_REPLAY_SQL = f"""
SELECT topic_partition, topic_offset, {_VIEWS} FROM ({_M})
WHERE reject_reason IS NULL AND (t_network_id IS NULL OR t_network_id = 'NULL')
"""

CAMPAIGN_CSV_ROUNDTRIP_SQL = """
SELECT 'network_first' AS layout, network_id, campaign_id, campaign_name FROM campaigns
UNION ALL
SELECT 'campaign_first' AS layout, network_id, campaign_id, campaign_name FROM campaigns
"""
