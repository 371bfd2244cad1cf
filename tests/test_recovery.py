"""Loads that stop anywhere and run again, and odd event pages. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pytest

from martops.functions.json_walk import flatten_text, item_texts, page_events
from martops.sources.event_pages import PAGE_SCHEMA, invalid_event_pages, page_entries
from martops.streaming import mail_events
from martops.streaming.mail_events import initialize_table, process_batch, read_state

EVENTS = "id string, event string, recipient string, url string, ip string, timestamp timestamp_ntz, envelope string, message string"


def at(day):
    return dt.datetime(2026, 11, day, 12)


def page(spark, number, *events):
    items = [{"id": i, "event": kind, "timestamp": (at(day) - dt.datetime(1970, 1, 1)).total_seconds()} for i, kind, day in events]
    return spark.createDataFrame([(number, "d", 1, None, None, 200, json.dumps({"items": items}))], PAGE_SCHEMA)


def state(spark, out):
    return sorted((r.id, r.event, r.timestamp.day) for r in read_state(spark, out).collect())


@pytest.fixture
def loaded(spark, tmp_path):
    """A table with one batch loaded; day 2 loses its only event to day 3."""
    out = str(tmp_path / "out")
    rows = [(i, "old", "", None, None, at(day), "{}", "{}") for i, day in (("a", 1), ("b", 1), ("c", 2), ("e", 4))]
    initialize_table(spark.createDataFrame(rows, EVENTS), out)
    batch = page(spark, 1, ("a", "new", 1), ("c", "new", 3), ("d", "new", 1))
    process_batch(spark, batch, 0, out)
    return out, batch


EXPECTED = [("a", "new", 1), ("b", "old", 1), ("c", "new", 3), ("d", "new", 1), ("e", "old", 4)]


def test_event_moves_to_another_day(spark, loaded):
    assert state(spark, loaded[0]) == EXPECTED


def test_stop_between_deleting_a_day_and_moving_the_new_one_in(spark, loaded):
    out, batch = loaded
    shutil.rmtree(f"{out}/table/day=2026-11-01")
    process_batch(spark, batch, 0, out)
    assert state(spark, out) == EXPECTED


def test_stop_before_the_stage_is_ready(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    initialize_table(spark.createDataFrame([("a", "old", "", None, None, at(1), "{}", "{}"), ("b", "old", "", None, None, at(1), "{}", "{}")], EVENTS), out)
    batch = page(spark, 1, ("a", "new", 2))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(mail_events, "merge_loaded", stop)
        with pytest.raises(KeyboardInterrupt):
            process_batch(spark, batch, 0, out)
    assert state(spark, out) == [("a", "old", 1), ("b", "old", 1)]
    process_batch(spark, batch, 0, out)
    process_batch(spark, page(spark, 2, ("b", "new", 2)), 1, out)
    assert state(spark, out) == [("a", "new", 2), ("b", "new", 2)]


def test_no_page_stops_a_load(spark):
    deep = '{"items": [' + '{"a":' * 200_000 + "1" + "}" * 200_000 + "]}"
    long = "9" * 5000
    bodies = [
        deep, '{"items": [{"id": "x", "event": "e", "timestamp": NaN}]}', '{"items": [{"id": "x", "event": "e", "timestamp": 1, "\\ud800": 1}]}',
        f'{{"items": [{{"id": {long}, "event": "e", "timestamp": 1, "message": {{"n": {long}}}}}]}}', '{"items": [7]}', '{"items": []}', None,
    ]
    pages = spark.createDataFrame([(i, "d", 1, None, None, 200, body) for i, body in enumerate(bodies)], PAGE_SCHEMA)
    assert sorted(map(tuple, invalid_event_pages(pages).collect()), key=repr) == [(0, None, "body"), (1, None, "body"), (4, 0, "not_object"), (6, None, "body")]
    valid = {r.page_id: r.flat for r in page_entries(pages).where("reason IS NULL").collect()}
    assert sorted(valid) == [2, 3] and valid[2]["?"] == "1"
    assert valid[3]["id"] == long and valid[3]["message"] == f'{{"n": {long}}}'
    assert item_texts(deep) is None and page_events(deep) is None and flatten_text(deep) == (False, None, None)


def test_rows_of_days_are_not_dealt_out_by_day(spark, capsys):
    """A day may hold much of the table, and its rows would meet in one task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = spark.sql("SELECT id, IF(id % 3 = 0, NULL, DATE'2026-01-01' + CAST(id % 3 AS INT)) AS day FROM range(30)")
        found = mail_events.rows_of_days(table, spark.sql("SELECT explode(array(NULL, DATE'2026-01-02')) AS day"))
        found.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert sorted(r.id for r in found.collect()) == [k for k in range(30) if k % 3 < 2]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
