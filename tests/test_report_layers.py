"""Reports change in one step: readers see the old minutes or the new ones, whenever a job stops."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.sql_compare import normalise
from viewpulse.operators.classify import classify, rejected, valid
from viewpulse.plans import common, report_history
from viewpulse.sinks import report_layers
from viewpulse.sinks.report_layers import add_layer, commits, read_layers

REPORT = "campaign_id int, network_id int, minute_timestamp timestamp, avg_duration double, total_count long"
START = datetime(2025, 3, 3, 6, tzinfo=timezone.utc)


def report(spark, minutes: range, count: int):
    rows = [(c, None if c == 3 else c, START + timedelta(minutes=m), 1.5, count) for m in minutes for c in (1, 2, 3)]
    return spark.createDataFrame(rows, REPORT)


def counts(df) -> dict[int, set[int]]:
    found: dict[int, set[int]] = {}
    for r in df.collect():
        found.setdefault(int(r.minute_timestamp_part[-2:]), set()).add(r.total_count)
    return found


def test_backfill_replaces_its_range_only(spark, scratch):
    assert read_layers(spark, scratch).count() == 0
    add_layer(report(spark, range(6), 1), scratch)
    before = read_layers(spark, scratch)
    add_layer(report(spark, range(10), 2).where("minute(minute_timestamp) != 3"), scratch, START + timedelta(minutes=2), START + timedelta(minutes=5))
    assert counts(read_layers(spark, scratch)) == {0: {1}, 1: {1}, 2: {2}, 4: {2}, 5: {1}}
    add_layer(report(spark, range(10), 3), scratch, START + timedelta(minutes=4))
    assert counts(read_layers(spark, scratch)) == {0: {1}, 1: {1}, 2: {2}, **{m: {3} for m in range(4, 10)}}
    # A reader that began before the changes still finds all it had.
    assert counts(before) == {m: {1} for m in range(6)}


@pytest.mark.parametrize("step", ["write_report", "commit_layer"])
def test_a_backfill_that_stops_changes_nothing(spark, scratch, monkeypatch, step):
    add_layer(report(spark, range(4), 1), scratch)
    real = getattr(report_layers, step)

    def stops(*args):
        if step == "write_report":
            real(args[0].limit(3), args[1])
        raise KeyboardInterrupt

    monkeypatch.setattr(report_layers, step, stops)
    with pytest.raises(KeyboardInterrupt):
        add_layer(report(spark, range(4), 2), scratch)
    assert counts(read_layers(spark, scratch)) == {m: {1} for m in range(4)}
    monkeypatch.undo()
    add_layer(report(spark, range(4), 2), scratch)
    assert counts(read_layers(spark, scratch)) == {m: {2} for m in range(4)}


def test_a_day_is_added_once_even_if_its_first_run_stops(spark, data_dir, scratch, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    messages, campaigns = common.messages(spark, folder), common.campaigns(spark, folder)
    days = [date(2025, 3, 3), date(2025, 3, 4)]
    report_history.add_day(messages, campaigns, scratch, days[0])

    def stops(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(report_history, "commit_layer", stops)
    with pytest.raises(KeyboardInterrupt):
        report_history.add_day(messages, campaigns, scratch, days[1])
    monkeypatch.undo()
    assert {c.run for c in commits(spark, scratch)} == {str(days[0])}
    for _ in range(2):
        report_history.add_day(messages, campaigns, scratch, days[1])
    both = messages.where("broker_time < '2025-03-05'")
    live = read_layers(spark, scratch).select("campaign_id", "network_id", "minute_timestamp", "total_count")
    classified = classify(both, "value")
    wanted = report_history._figures(valid(classified), campaigns).drop("total_duration")
    assert normalise([tuple(r) for r in live.collect()]) == normalise([tuple(r) for r in wanted.collect()])
    assert report_history.rejected_messages(spark, scratch).count() == rejected(classified).count()


def test_covered_and_unwanted_layers_are_not_read(spark, scratch, monkeypatch):
    for count in (1, 2, 3):
        add_layer(report(spark, range(6), count), scratch, *([START + timedelta(minutes=4)] if count == 3 else []))
    listed = []
    read = report_layers.read_report
    monkeypatch.setattr(report_layers, "read_report", lambda s, path, schema: listed.append(path) or read(s, path, schema))
    assert counts(read_layers(spark, scratch)) == {**{m: {2} for m in range(4)}, 4: {3}, 5: {3}}
    assert len(listed) == 2
    assert counts(read_layers(spark, scratch, ranges=[("2025-03-03-06-05", "2025-03-03~")])) == {5: {3}}
    assert counts(read_layers(spark, scratch, ranges=[("2025-03-03-06-03", "2025-03-03-06-05")])) == {3: {2}, 4: {3}}


def test_a_run_lists_only_layers_with_its_days(spark, data_dir, scratch, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    messages, campaigns = common.messages(spark, folder), common.campaigns(spark, folder)
    report_history.add_day(messages, campaigns, scratch, date(2025, 3, 3))
    listed = []
    read = report_layers.read_report
    monkeypatch.setattr(report_layers, "read_report", lambda s, path, schema: listed.append(path) or read(s, path, schema))
    report_history.add_day(messages, campaigns, scratch, date(2025, 3, 4))
    report_history.changes(spark, scratch).collect()
    assert not listed
