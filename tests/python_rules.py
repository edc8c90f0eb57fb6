"""A plain-Python statement of the validation and parsing rules.

Tests run it row by row on small inputs and compare the Spark expressions
with it; it is deliberately written in the most direct way, not for speed.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ("view_id", "start_timestamp", "end_timestamp", "banner_id", "campaign_id", "network_id")
DEFAULT_REQUIRED = FIELDS[:5]
STRICT_REQUIRED = FIELDS

_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")
_SPACE = " \t\n\r\x0b\x0c﻿"


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def decode(raw):
    if raw is None:
        return None
    if isinstance(raw, str):
        return raw
    return bytes(raw).decode("utf-8", "replace")


def read_object(raw):
    """(status, object): status is 'empty', 'malformed' or 'object'."""
    if raw is None:
        return "empty", None
    if isinstance(raw, (bytes, bytearray, memoryview)):
        try:
            text = bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            return "malformed", None
    else:
        text = raw
    text = text.strip(_SPACE)
    if text == "":
        return "empty", None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    return "object", obj


def parse_instant(text):
    if not isinstance(text, str) or not _TS.fullmatch(text):
        return None
    t = text.replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def type_ok(name, x) -> bool:
    if name == "view_id":
        return isinstance(x, str) or _is_int(x)
    if name in ("start_timestamp", "end_timestamp"):
        return isinstance(x, str)
    if name == "banner_id":
        return _is_int(x) and -(2**63) <= x < 2**63
    return _is_int(x) and -(2**31) <= x < 2**31


def wrong_fields(obj):
    return [f for f in FIELDS if obj.get(f) is not None and not type_ok(f, obj[f])]


def missing_fields(obj, required=DEFAULT_REQUIRED):
    return [f for f in required if obj.get(f) is None]


def reason(raw, required=DEFAULT_REQUIRED):
    status, obj = read_object(raw)
    if status == "empty":
        return "empty_payload"
    if status == "malformed":
        return "malformed_json"
    if wrong_fields(obj):
        return "wrong_type"
    if missing_fields(obj, required):
        return "missing_field"
    if any(parse_instant(obj[f]) is None for f in ("start_timestamp", "end_timestamp")):
        return "bad_timestamp"
    return None


def typed(raw):
    """Typed fields of an object body; unreadable or wrong fields are None."""
    status, obj = read_object(raw)
    if status != "object":
        return None
    out = {}
    for f in FIELDS:
        x = obj.get(f)
        if x is None or not type_ok(f, x):
            out[f] = None
        elif f == "view_id":
            out[f] = str(x)
        elif f in ("start_timestamp", "end_timestamp"):
            out[f] = parse_instant(x)
        else:
            out[f] = x
    return out


def duration(start, end):
    def floor_secs(v):
        return math.floor((v - dt.datetime(1970, 1, 1)).total_seconds())

    return float(floor_secs(end) - floor_secs(start))
