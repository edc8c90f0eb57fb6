"""Validation of view-log bodies: one reject reason per message, or none.

The rules are tried in a fixed order and the first that holds names the
reason; a null reason means the body is a valid view:

1. ``empty_payload``: the body is null, empty or only white space (a
   byte-order mark and carriage returns count as white space).
2. ``malformed_json``: the body is not UTF-8, not JSON, or JSON that is not
   an object.
3. ``wrong_type``: a present field holds the wrong JSON type: ``view_id`` must
   be a string or an integer, the timestamps strings, ``banner_id`` an integer
   within 64 bits, ``campaign_id`` and ``network_id`` integers within 32 bits.
   Quoted numbers, fractions, booleans, arrays and objects are all wrong.
4. ``missing_field``: a required field is absent or null.
5. ``bad_timestamp``: a timestamp is not ``YYYY-MM-DD[T ]HH:MM:SS[.f{1,6}][Z|±HH:MM]``
   or names no real date and time.

Every step is a narrow, per-row projection: classifying never shuffles, so it
scales with the number of input splits.  The JSON body is parsed exactly once
per row into a Variant; the field tests read that binary value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from viewpulse.functions import payload as P

# Shape of the quarantine's parsed_value: fields as far as they could be read,
# timestamps kept as their text.
PARSED_VALUE_TYPE = StructType(
    [
        StructField("view_id", StringType()),
        StructField("start_timestamp", StringType()),
        StructField("end_timestamp", StringType()),
        StructField("banner_id", LongType()),
        StructField("campaign_id", IntegerType()),
        StructField("network_id", IntegerType()),
    ]
)

TYPED_VIEW_COLUMNS = ("view_id", "start_timestamp", "end_timestamp", "banner_id", "campaign_id", "network_id")

_TEXT = "__text"
_TRIM = "__trim"
_DOC = "__doc"
_PARSED = "__parsed"


def _v(name: str) -> str:
    return f"__v_{name}"


def _t(name: str) -> str:
    return f"__t_{name}"


def _computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` by a one-row generator.

    Its outputs are new attributes, so the optimizer can neither copy their
    expressions into every later use nor push a filter on them below it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def read_bodies(df: DataFrame, body: Column | str) -> DataFrame:
    """Add the working columns the rules read: the body text, the parsed
    document, and each view field's Variant value and JSON type.

    ``body`` may be binary (decoded as UTF-8 without replacement, so invalid
    bytes stay detectable) or text.
    """
    # A repeated key is legal JSON; the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = (F.col(body) if isinstance(body, str) else body).cast("string")
    out = _computed_once(df, {_TEXT: text, _TRIM: P.strip_edges(text)})
    out = _computed_once(out, {_PARSED: F.when(P.is_utf8(F.col(_TEXT)), P.parse_document(F.col(_TRIM)))})
    out = _computed_once(out, {_DOC: P.document(F.col(_PARSED), F.col(_TRIM))})
    out = _computed_once(out, {_v(f): P.field(F.col(_DOC), f) for f in P.VIEW_FIELDS})
    return _computed_once(out, {_t(f): P.json_type(F.col(_v(f))) for f in P.VIEW_FIELDS})


def drop_working(df: DataFrame) -> DataFrame:
    return df.drop(_TEXT, _TRIM, _DOC, _PARSED, *[_v(f) for f in P.VIEW_FIELDS], *[_t(f) for f in P.VIEW_FIELDS])


def is_empty() -> Column:
    return F.col(_TEXT).isNull() | (F.col(_TRIM) == F.lit(""))


def is_object() -> Column:
    """The body parsed as a JSON object."""
    return F.col(_DOC).isNotNull()


def field_present(name: str) -> Column:
    return P.is_present(F.col(_t(name)))


def field_type_ok(name: str) -> Column:
    return P.type_ok(name, F.col(_v(name)), F.col(_t(name)), F.col(_TRIM))


def field_wrong_type(name: str) -> Column:
    return field_present(name) & ~field_type_ok(name)


def timestamp_text(name: str) -> Column:
    """The text of a string timestamp field."""
    return F.when(F.col(_t(name)) == F.lit("STRING"), F.variant_get(F.col(_v(name)), "$", "string"))


def reason_column(required: Sequence[str] = P.DEFAULT_REQUIRED) -> Column:
    """The reject reason over the working columns of :func:`read_bodies`."""
    wrong = F.lit(False)
    for f in P.VIEW_FIELDS:
        wrong = wrong | field_wrong_type(f)
    missing = F.lit(False)
    for f in required:
        missing = missing | ~field_present(f)
    bad_ts = F.lit(False)
    for f in ("start_timestamp", "end_timestamp"):
        bad_ts = bad_ts | ~P.timestamp_ok(timestamp_text(f))
    return (
        F.when(is_empty(), F.lit(P.EMPTY_PAYLOAD))
        .when(~is_object(), F.lit(P.MALFORMED_JSON))
        .when(wrong, F.lit(P.WRONG_TYPE))
        .when(missing, F.lit(P.MISSING_FIELD))
        .when(bad_ts, F.lit(P.BAD_TIMESTAMP))
    )


def typed_fields() -> dict[str, Column]:
    """Each view field read with its type, null when absent or unreadable."""
    ok = {f: field_present(f) & field_type_ok(f) for f in P.VIEW_FIELDS}
    return {
        "view_id": F.when(ok["view_id"], P.view_id_text(F.col(_v("view_id")), F.col(_t("view_id")), F.col(_TRIM))),
        "start_timestamp": F.when(ok["start_timestamp"], P.timestamp_instant(timestamp_text("start_timestamp"))),
        "end_timestamp": F.when(ok["end_timestamp"], P.timestamp_instant(timestamp_text("end_timestamp"))),
        "banner_id": F.when(ok["banner_id"], F.variant_get(F.col(_v("banner_id")), "$", "bigint")),
        "campaign_id": F.when(ok["campaign_id"], F.variant_get(F.col(_v("campaign_id")), "$", "int")),
        "network_id": F.when(ok["network_id"], F.variant_get(F.col(_v("network_id")), "$", "int")),
    }


def parsed_value() -> Column:
    """The quarantine's view of a body: readable fields, timestamps as text."""
    ok = {f: field_present(f) & field_type_ok(f) for f in P.VIEW_FIELDS}
    return F.struct(
        F.when(ok["view_id"], P.view_id_text(F.col(_v("view_id")), F.col(_t("view_id")), F.col(_TRIM))).alias("view_id"),
        F.when(ok["start_timestamp"], timestamp_text("start_timestamp")).alias("start_timestamp"),
        F.when(ok["end_timestamp"], timestamp_text("end_timestamp")).alias("end_timestamp"),
        F.when(ok["banner_id"], F.variant_get(F.col(_v("banner_id")), "$", "bigint")).alias("banner_id"),
        F.when(ok["campaign_id"], F.variant_get(F.col(_v("campaign_id")), "$", "int")).alias("campaign_id"),
        F.when(ok["network_id"], F.variant_get(F.col(_v("network_id")), "$", "int")).alias("network_id"),
    )


def classify(
    df: DataFrame,
    body: Column | str = "value",
    required: Sequence[str] = P.DEFAULT_REQUIRED,
    *,
    with_parsed_value: bool = False,
) -> DataFrame:
    """Add ``reject_reason`` and the six typed view fields to every row.

    ``required`` picks the fields that must be present: the five producer
    fields by default, :data:`STRICT_REQUIRED` to demand ``network_id`` too.
    Rows are never dropped or reordered; input columns are kept.
    """
    work = read_bodies(df, body)
    cols = {"reject_reason": reason_column(required), **typed_fields()}
    if with_parsed_value:
        cols["parsed_value"] = parsed_value()
    return drop_working(work.withColumns(cols))


def valid(classified: DataFrame) -> DataFrame:
    """Rows with no reject reason."""
    return classified.filter(F.col("reject_reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    """Rows with a reject reason."""
    return classified.filter(F.col("reject_reason").isNotNull())
