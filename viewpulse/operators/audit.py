"""Data-quality audits of the view feed and the campaign dimension.

Aggregations that could meet a hot key (a campaign or view id holding a large
share of all rows) are written in two steps: first group on the key together
with a spreading column (the message position, a start time), which every
task pre-aggregates, then fold the partial rows per key.  No task ever
receives all raw rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import payload as P
from viewpulse.operators import classify as C
from viewpulse.operators.enrich import bounded_broadcast, join_campaigns


def inspect(df: DataFrame, body: str = "value", required: Sequence[str] = P.DEFAULT_REQUIRED) -> DataFrame:
    """Classify and keep the working columns the field-level audits read."""
    work = C.read_bodies(df, body)
    return work.withColumn("reject_reason", C.reason_column(required))


def missing_fields(inspected: DataFrame, keep: Sequence[str], required: Sequence[str] = P.DEFAULT_REQUIRED) -> DataFrame:
    """Object bodies lacking required fields, with the lacking names joined by commas."""
    names = F.concat_ws(",", *[F.when(~C.field_present(f), F.lit(f)) for f in required])
    objects = inspected.filter(C.is_object() & ~C.is_empty())
    return objects.select(*keep, names.alias("missing")).filter(F.col("missing") != F.lit(""))


def wrong_type_fields(inspected: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per object body and field whose present value has the wrong type;
    ``json_value`` is that value as compact JSON text.

    Numbers and nested values are taken from the body, so ``7.0`` and the order of keys stay as sent.
    """

    def json_value(name: str) -> Column:
        parsed = F.to_json(F.col(C._v(name)))
        sent = F.get_json_object(C._TRIM, f"$.{name}")
        return F.when(F.col(C._t(name)) == F.lit("STRING"), parsed).otherwise(F.coalesce(sent, parsed))

    entries = F.array(
        *[
            F.when(
                C.field_wrong_type(f),
                F.struct(F.lit(f).alias("field"), json_value(f).alias("json_value")),
            )
            for f in P.VIEW_FIELDS
        ]
    )
    objects = inspected.filter(C.is_object() & ~C.is_empty())
    exploded = objects.select(*keep, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("__e"))
    return exploded.select(*keep, "__e.field", "__e.json_value")


def bad_timestamp_fields(inspected: DataFrame, keep: Sequence[str]) -> DataFrame:
    """For bodies rejected as ``bad_timestamp``: each timestamp field whose text fails."""
    ts_fields = ("start_timestamp", "end_timestamp")
    entries = F.array(
        *[
            F.when(
                ~P.timestamp_ok(C.timestamp_text(f)),
                F.struct(F.lit(f).alias("field"), C.timestamp_text(f).alias("text")),
            )
            for f in ts_fields
        ]
    )
    rows = inspected.filter(F.col("reject_reason") == F.lit(P.BAD_TIMESTAMP))
    exploded = rows.select(*keep, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("__e"))
    return exploded.select(*keep, "__e.field", "__e.text")


def unknown_keys(inspected: DataFrame) -> DataFrame:
    """Top-level keys outside the view schema, with how many object bodies hold each."""
    objects = inspected.filter(C.is_object() & ~C.is_empty())
    keys = objects.select(F.explode(F.map_keys(F.variant_get(F.col(C._DOC), "$", "map<string,variant>"))).alias("body_key"))
    known = F.array(*[F.lit(f) for f in P.VIEW_FIELDS])
    return (
        keys.filter(~F.array_contains(known, F.col("body_key")))
        .groupBy("body_key")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def duplicate_view_ids(views: DataFrame) -> DataFrame:
    """View ids used by more than one valid message.

    ``rows``: messages with the id; ``offsets``: distinct (partition, offset)
    pairs; ``starts``: distinct start instants.  Both distinct counts read the
    views, so pass a stored table; a hot id reaches each as pre-aggregated
    partial rows.
    """
    cells = views.groupBy("view_id", "topic_partition", "topic_offset", "start_timestamp").agg(
        F.count(F.lit(1)).alias("__n")
    )
    counts = (
        cells.groupBy("view_id", "topic_partition", "topic_offset")
        .agg(F.sum("__n").alias("__n"))
        .groupBy("view_id")
        .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("offsets"))
        .filter(F.col("rows") > 1)
    )
    starts = (
        cells.groupBy("view_id", "start_timestamp")
        .agg(F.lit(1).alias("__one"))
        .groupBy("view_id")
        .agg(F.count(F.lit(1)).alias("starts"))
    )
    return counts.join(starts, "view_id", "left").select(
        "view_id", F.col("rows").cast("long"), F.col("offsets").cast("long"), F.col("starts").cast("long")
    )


def repeated_bodies(messages: DataFrame) -> DataFrame:
    """Message bodies found in more than one row: ``rows`` holding it and
    ``offsets``, its distinct (partition, offset) positions.  ``rows`` above
    ``offsets`` means a landing repeat; ``offsets`` above 1 a producer retry.

    Bodies are large and nearly all unique, so rows and positions are counted
    per SHA-256 digest.  For each repeated digest one body is then fetched by
    its first position, which spreads a body that very many messages share.
    """
    position = ("topic_partition", "topic_offset")
    bodies = messages.filter(F.col("value").isNotNull()).select(*position, "value", F.sha2("value", 256).alias("__digest"))
    repeated = (
        bodies.groupBy("__digest", *position)
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("__digest")
        .agg(
            F.sum("__n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("offsets"),
            F.min(F.struct(*position)).alias("__first"),
        )
        .filter(F.col("rows") > 1)
        .withColumnRenamed("__digest", "__repeated")
    )
    at_first = [F.col(c).eqNullSafe(F.col(f"__first.{c}")) for c in position]
    found = bodies.join(repeated, [F.col("__digest") == F.col("__repeated"), *at_first])
    # A message landed twice is found twice.
    return found.groupBy("__digest", "rows", "offsets").agg(F.first("value").alias("value")).select("value", "rows", "offsets")


def unknown_campaigns(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Valid views per campaign id that no (non-null) dimension row carries.

    Views are counted per campaign first, so the anti-join sees one row per
    campaign id rather than one per view.
    """
    per_campaign = views.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("views"))
    known = bounded_broadcast(campaigns.select("campaign_id").filter(F.col("campaign_id").isNotNull())).distinct()
    return per_campaign.join(known, "campaign_id", "left_anti")


def duplicate_campaign_keys(campaigns: DataFrame) -> DataFrame:
    """Campaign ids listed more than once: rows and distinct non-null networks."""
    return (
        campaigns.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("network_id").alias("networks"))
        .filter(F.col("rows") > 1)
    )


def network_mismatches(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Joined views whose own network differs from the campaign's, counted per
    campaign, campaign network and view network."""
    joined = join_campaigns(views, campaigns, "campaign", keep_view_network="view_network_id")
    differ = (
        F.col("network_id").isNotNull()
        & F.col("view_network_id").isNotNull()
        & (F.col("network_id") != F.col("view_network_id"))
    )
    return (
        joined.filter(differ)
        .groupBy("campaign_id", "network_id", "view_network_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def key_mismatches(views_with_key: DataFrame) -> DataFrame:
    """Valid messages whose key is missing or names another view than the body."""
    key = P.decode_utf8(F.col("msg_key"))
    return (
        views_with_key.withColumn("msg_key", key)
        .filter(F.col("msg_key").isNull() | (F.col("msg_key") != F.col("view_id")))
    )
