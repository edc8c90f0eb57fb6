"""Randomised bodies: the Spark classifier agrees with the plain statement of the rules.

Bodies are generated by hypothesis and made up for the test: objects whose
view fields take values of every JSON type (including out-of-range
integers, near-miss timestamps and nulls), plus raw text that is often not
JSON at all.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import python_rules as R
from viewpulse.operators import classify as C

_TS = st.one_of(
    st.sampled_from(
        [
            "2025-03-03T10:00:05.123456",
            "2025-03-03 10:00:05",
            "2025-03-03 10:00:05.123",
            "2025-03-03T10:00:05Z",
            "2025-03-03T10:00:05.5+02:00",
            "2025-03-03T10:00:05-05:30",
            "2025-02-30 10:00:00",
            "2025-03-03 24:00:00",
            "2025-03-03 10:60:00",
            "2025-03-03T10:00:05.1234567",
            "2025-03-03T10:00",
            "soon",
            "",
            "03/03/2025 10:00",
            "1970-01-01 00:00:00",
        ]
    ),
    st.text(max_size=8),
)

_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.integers(min_value=-(2**31) - 2, max_value=2**31 + 2),
    st.integers(min_value=-(10**6), max_value=10**6).map(lambda i: i + 0.25),
    st.text(max_size=6),
    st.lists(st.integers(min_value=0, max_value=9), max_size=2),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(min_value=0, max_value=9), max_size=1),
    _TS,
)

_GOOD = {
    "view_id": st.one_of(st.text(max_size=6), st.integers(min_value=-(2**40), max_value=2**40)),
    "start_timestamp": _TS,
    "end_timestamp": _TS,
    "banner_id": st.integers(min_value=-(2**63), max_value=2**63 - 1),
    "campaign_id": st.integers(min_value=-(2**31), max_value=2**31 - 1),
    "network_id": st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
}


@st.composite
def bodies(draw):
    kind = draw(st.integers(min_value=0, max_value=9))
    if kind == 0:
        return draw(st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["", " ", "null", "[]", "{", "42"])))
    obj = {}
    for name, good in _GOOD.items():
        mode = draw(st.integers(min_value=0, max_value=5))
        if mode == 0:
            continue
        obj[name] = draw(_VALUES) if mode == 1 else draw(good)
    if draw(st.booleans()):
        obj[draw(st.sampled_from(["user_agent", "placement", "View_ID"]))] = draw(_VALUES)
    text = json.dumps(obj)
    edit = draw(st.integers(min_value=0, max_value=6))
    if edit == 0:
        text = text[: draw(st.integers(min_value=0, max_value=len(text)))]
    elif edit == 1:
        text = "﻿" + text + "\r"
    elif edit == 2:
        text = " \t" + text + "\n"
    return text


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bodies(), min_size=50, max_size=200))
def test_random_bodies(spark, batch):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(batch)], "id int, value string")
    rows = C.classify(df, "value").orderBy("id").collect()
    for body, row in zip(batch, rows):
        assert row.reject_reason == R.reason(body), body
        typed = R.typed(body)
        if typed is not None:
            assert {f: getattr(row, f) for f in R.FIELDS} == typed, body


def test_valid_plus_rejected_is_everything(spark, data_dir):
    from viewpulse.plans import feed_quality

    for scale in ("sf0.001", "odd"):
        folder = f"{data_dir}/{scale}"
        totals = {(r.source, r.outcome): r.rows for r in feed_quality.classification_totals(spark, folder).collect()}
        messages = spark.read.parquet(f"{folder}/view_messages.parquet").count()
        lines = spark.read.parquet(f"{folder}/view_log_lines.parquet").count()
        assert sum(v for (s, _), v in totals.items() if s == "topic") == messages
        assert sum(v for (s, _), v in totals.items() if s == "files") == lines
