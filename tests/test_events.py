"""Event loading: whole-table comparisons with a plain-Python loader, the
load's laws, and edge cases of each event operator."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from martops.functions.events import event_time, join_recipients, subdocument_json, with_flat
from martops.operators.events import high_water_mark, replace_by_key
from martops.plans import events

FOLDERS = ["sf0.01", "odd"]


def test_unpack_keeps_key_order_and_positions(spark, sf001):
    rows = events.unpack_event_pages(spark, sf001).where("page_id = 0 AND pos < 3").orderBy("pos").collect()
    assert [r.pos for r in rows] == [0, 1, 2]
    assert list(json.loads(rows[0].item).keys())[0] == "id"


def _flat(spark, texts, precedence="last"):
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    return [r.flat for r in with_flat(df, "j", precedence).collect()]


def test_flatten_last_nested_name_wins(spark):
    a, b = _flat(spark, ['{"id":"a","m":{"id":"b"}}', '{"m":{"id":"b"},"id":"a","l":[{"id":"c"}]}'])
    assert json.loads(a["id"]) == "b" and json.loads(a["m"]) == {"id": "b"}
    assert json.loads(b["id"]) == "a" and "l" in b
    (top,) = _flat(spark, ['{"id":"a","m":{"id":"b"}}'], "top")
    assert json.loads(top["id"]) == "a"


def test_flatten_rejects_non_objects(spark):
    # Made-up entries: a list, a bare string, a number, broken JSON and NULL.
    assert _flat(spark, ["[1]", '"x"', "5", "{broken", None]) == [None] * 5


def test_join_recipients_cases(spark):
    df = spark.createDataFrame(
        [('["a","b"]', '"c"'), ('"a"', "[]"), (None, None)], "r string, rs string"
    )
    got = [r[0] for r in df.select(join_recipients(F.col("r"), F.col("rs"))).collect()]
    assert got == ["c|a|b", "a|", ""]


def test_event_time_rounds_to_microsecond_then_cuts(spark):
    df = spark.createDataFrame([("1704067207.9",), ("1704067207.9999996",)], "t string")
    got = [r[0] for r in df.select(event_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 7), dt.datetime(2024, 1, 1, 0, 0, 8)]


def test_subdocument_json_missing_null_and_string(spark):
    (flat,) = _flat(spark, ['{"message": null}'])
    (flat2,) = _flat(spark, ['{"message": "OK"}'])
    df = spark.createDataFrame([({},), (flat,), (flat2,)], "f map<string,string>")
    got = [r[0] for r in df.select(subdocument_json(F.col("f"), "message")).collect()]
    assert got == ["{}", "null", '"OK"']


def test_replace_by_key_keeps_batch_repeats(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1)], "id string, v int")
    batch = spark.createDataFrame([("b", 2), ("b", 2), ("c", 2)], "id string, v int")
    got = sorted(tuple(r) for r in replace_by_key(target, batch, ["id"]).collect())
    assert got == [("a", 1), ("b", 2), ("b", 2), ("c", 2)]


def test_high_water_mark_of_empty_target_is_initial(spark):
    empty = spark.createDataFrame([], "timestamp timestamp_ntz")
    row = high_water_mark(empty, initial=dt.datetime(2026, 9, 1)).first()
    assert row.mark == dt.datetime(2026, 9, 1)
    assert row.begin_param == "Tue, 01 Sep 2026 00:00:00 -0000"


def test_stalled_pages_detects_a_full_page_in_one_second(spark, tmp_path):
    # Made-up API pages: one full page inside one second, one spread out.
    full = {"items": [{"id": f"e{i}", "event": "x", "timestamp": 1700000000.25} for i in range(300)]}
    spread = {"items": [{"id": f"s{i}", "event": "x", "timestamp": 1700000000 + i} for i in range(300)]}
    pages = spark.createDataFrame(
        [(1, "d", 200, json.dumps(full)), (2, "d", 200, json.dumps(spread))],
        "page_id long, domain string, status_code int, body string",
    )
    folder = str(tmp_path)
    pages.write.parquet(f"{folder}/event_pages.parquet")
    got = [tuple(r) for r in events.stalled_event_pages(spark, folder).collect()]
    assert got == [(1, "d", dt.datetime(2023, 11, 14, 22, 13, 20))]


def _names_outside_arrays(obj, out):
    for k, v in obj.items():
        out.append(k)
        if isinstance(v, dict):
            _names_outside_arrays(v, out)
    return out


def test_load_stopped_before_its_commit_is_repeated(spark, sf001, tmp_path):
    from martops.plans.events import ingest_events
    from martops.session import read_table

    pages, target = read_table(spark, sf001, "event_pages"), read_table(spark, sf001, "mail_events")
    earlier = target.where("timestamp < timestamp_ntz'2026-11-16 00:00:00'")
    earlier.write.parquet(str(tmp_path / "target"))
    paths = [str(tmp_path / name) for name in ("next", "quarantine", "stage")]
    load = lambda: sorted(map(str, ingest_events(spark, pages, spark.read.parquet(str(tmp_path / "target")), *paths).collect()))
    whole = load()
    for part in sorted((tmp_path / "next").glob("part-*"))[1:]:  # the output as a stop would leave it
        part.unlink()
    assert load() == whole and len(whole) > earlier.count()


