"""Pages, URLs and events at the edges of their formats; all of them are made up for the tests."""

from __future__ import annotations

import json
from martops.functions.json_walk import flatten_text, item_texts
from martops.sources.event_pages import PAGE_SCHEMA
from martops.streaming.mail_events import initialize_table, process_batch, read_state


def test_repeated_keys_keep_text_order():
    ok, names, values = flatten_text('{"id":"a","m":{"id":"b"},"id":"c"}')
    assert ok and dict(zip(names, values))["id"] == '"c"'


def test_body_is_one_object():
    assert item_texts('{"items":["OK", null, {"b":1.10,"a":2}]}') == ['"OK"', "null", '{"b": 1.10, "a": 2}']
    assert item_texts('{"items":[]} {"x":1}') is None and item_texts('{"items":{}}') is None and item_texts(None) is None


def test_stream_keeps_events_without_a_time(spark, tmp_path):
    out = str(tmp_path)
    initialize_table(spark.createDataFrame([], "id string, event string, recipient string, url string, ip string, timestamp timestamp_ntz, envelope string, message string"), out)
    for batch, name in enumerate("ab"):
        body = json.dumps({"items": [{"id": name, "event": "opened", "timestamp": None}]})
        process_batch(spark, spark.createDataFrame([(batch, "d", 1, None, None, 200, body)], PAGE_SCHEMA), batch, out)
    assert sorted(r.id for r in read_state(spark, out).collect()) == ["a", "b"]
