"""Column expressions that read view-log payloads.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.  A body is read once with
``try_parse_json`` into a Variant; every type and presence test afterwards is
a cheap lookup into that binary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six fields of a view log, in the order the schema declares them.
VIEW_FIELDS = (
    "view_id",
    "start_timestamp",
    "end_timestamp",
    "banner_id",
    "campaign_id",
    "network_id",
)

# Fields every producer sends; network_id is optional by default.
DEFAULT_REQUIRED = ("view_id", "start_timestamp", "end_timestamp", "banner_id", "campaign_id")

# The strict preset also requires the network.
STRICT_REQUIRED = DEFAULT_REQUIRED + ("network_id",)

# Reject reasons, in the order the rules are tried.
EMPTY_PAYLOAD = "empty_payload"
MALFORMED_JSON = "malformed_json"
WRONG_TYPE = "wrong_type"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (EMPTY_PAYLOAD, MALFORMED_JSON, WRONG_TYPE, MISSING_FIELD, BAD_TIMESTAMP)

# Accepted timestamp text: date, 'T' or space, time, 1-6 fraction digits,
# then optionally 'Z' or a +HH:MM / -HH:MM offset.
TIMESTAMP_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# White space trimmed around a body: space, tab, line feed, vertical tab,
# form feed, carriage return and the byte-order mark.
_EDGE_SPACE = " \t\n\x0b\x0c\r\ufeff"


def decode_utf8(raw: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def is_utf8(text: Column) -> Column:
    return F.is_valid_utf8(text)


def strip_edges(text: Column) -> Column:
    """Remove white space, byte-order marks and carriage returns at both ends."""
    return F.btrim(text, F.lit(_EDGE_SPACE))


def parse_document(trimmed: Column) -> Column:
    """Parse trimmed text that starts as a JSON object into a Variant; see :func:`document`.

    ``try_parse_json`` stops after the first complete value, so the text is parsed
    as the first element of an array whose second element is the text's digest.
    """
    framed = F.concat(F.lit("["), trimmed, F.lit(',"'), F.md5(trimmed), F.lit('"]'))
    return F.when(trimmed.startswith("{"), F.try_parse_json(framed))


def document(parsed: Column, trimmed: Column) -> Column:
    """The object that :func:`parse_document` read, or null if the text is not exactly one object."""
    digest = F.try_variant_get(parsed, "$[1]", "string")
    return F.when(digest == F.md5(trimmed), F.variant_get(parsed, "$[0]", "variant"))


def field(doc: Column, name: str) -> Column:
    """The Variant value of a top-level key; SQL null when the key is absent."""
    return F.variant_get(doc, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Type name of a Variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    ARRAY<..>, OBJECT<..>, or VOID for JSON null; null when absent."""
    return F.schema_of_variant(value)


def is_present(jtype: Column) -> Column:
    return jtype.isNotNull() & (jtype != F.lit("VOID"))


def is_json_integer(jtype: Column) -> Column:
    """An integer token of any size (a whole-number decimal is an integer too)."""
    return (jtype == F.lit("BIGINT")) | jtype.rlike(r"^DECIMAL\([0-9]+,0\)$")


def type_ok(name: str, value: Column, jtype: Column, body: Column | None = None) -> Column:
    """True when a present value has the type its field allows.

    A Variant stores ``7.0`` as a whole decimal, like an integer too large
    for 64 bits, and integers of over 38 digits as doubles.  Only ``view_id`` accepts integers of any size, so for it
    alone such a number is checked against its JSON text in ``body`` (a
    second look at the body, done only for these rare values).
    """
    if name == "view_id":
        whole_decimal = jtype.rlike(r"^DECIMAL\([0-9]+,0\)$") | (jtype == F.lit("DOUBLE"))
        if body is None:
            integer_text = F.lit(True)
        else:
            integer_text = F.get_json_object(body, "$.view_id").rlike(r"^-?[0-9]+$")
        return (
            (jtype == F.lit("STRING"))
            | (jtype == F.lit("BIGINT"))
            | F.when(whole_decimal, F.coalesce(integer_text, F.lit(False))).otherwise(F.lit(False))
        )
    if name in ("start_timestamp", "end_timestamp"):
        return jtype == F.lit("STRING")
    if name == "banner_id":
        return jtype == F.lit("BIGINT")
    # campaign_id and network_id: integers within signed 32 bits
    return (jtype == F.lit("BIGINT")) & F.try_variant_get(value, "$", "int").isNotNull()


def view_id_text(value: Column, jtype: Column, body: Column) -> Column:
    """A view id as text; one too long for a decimal is taken from the body's JSON text."""
    return F.when(jtype == F.lit("DOUBLE"), F.get_json_object(body, "$.view_id")).otherwise(F.variant_get(value, "$", "string"))


def timestamp_instant(text: Column) -> Column:
    """Read accepted timestamp text as an instant; text without a zone is UTC.

    The zone is made explicit before the cast, so the result does not depend
    on the session time zone.  Impossible dates and times give null.
    """
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_TEXT), zoned.try_cast("timestamp"))


def timestamp_ok(text: Column) -> Column:
    return timestamp_instant(text).isNotNull()


def view_duration(start: Column, end: Column) -> Column:
    """Whole end second minus whole start second, as a double.

    Each instant is floored to epoch seconds first, so 00:00:00.9 to 00:00:01.1
    lasts 1 second and 00:00:01.1 to 00:00:01.9 lasts 0.
    """
    return (F.unix_seconds(end) - F.unix_seconds(start)).cast("double")


def _pad2(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def utc_minute_label(ts: Column) -> Column:
    """The UTC minute of an instant as yyyy-MM-dd-HH-mm.

    Built from epoch seconds, so the label is the same whatever the session
    time zone is.
    """
    secs = F.unix_seconds(ts)
    day = F.floor(secs / 86400)
    in_day = secs - day * 86400
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.concat_ws("-", date, _pad2(F.floor(in_day / 3600)), _pad2(F.floor((in_day % 3600) / 60)))


def utc_hour_label(ts: Column) -> Column:
    """The UTC hour of an instant as yyyy-MM-dd-HH."""
    secs = F.unix_seconds(ts)
    day = F.floor(secs / 86400)
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.concat_ws("-", date, _pad2(F.floor((secs - day * 86400) / 3600)))


def utc_iso_micros(ts: Column) -> Column:
    """An instant as UTC ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` with no zone suffix.

    Built from epoch microseconds, independent of the session time zone.
    """
    micros = F.unix_micros(ts)
    # The remainder comes first: large quotients are not exact as doubles.
    in_day = F.pmod(micros, F.lit(86_400_000_000))
    day = F.round((micros - in_day) / F.lit(86_400_000_000))
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    secs = F.floor(in_day / 1_000_000)
    frac = F.lpad((in_day % 1_000_000).cast("string"), 6, "0")
    clock = F.concat_ws(":", _pad2(F.floor(secs / 3600)), _pad2(F.floor((secs % 3600) / 60)), _pad2(secs % 60))
    return F.concat(date, F.lit("T"), clock, F.lit("."), frac)
