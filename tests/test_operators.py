"""Small operators: separate upsert and retire steps, first-per-key,
sources and sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martops.operators import catalog as cat
from martops.operators.events import append_batches, first_per_key
from martops.operators.monitor import monitor_runs
from martops.session import new_run_dir
from martops.sources.tables import clear_stage, read_pages, scan_table, stage_batch, write_alerts, write_evidence

NOW = dt.datetime(2026, 11, 30)


def test_upsert_then_tombstone_equals_fused_merge(spark):
    old = dt.datetime(2026, 1, 1)
    target = spark.createDataFrame(
        [("1", "a", old, None), ("2", "b", old, old), ("3", "c", old, None), ("4", "d", old, old)],
        "k string, v string, updated_at timestamp_ntz, replaced_at timestamp_ntz",
    )
    snap = spark.createDataFrame([("1", "A"), ("2", None), ("5", "E")], "k string, v string")
    two_step = cat.tombstone_missing(cat.upsert_snapshot(target, snap, ["k"], NOW), snap, ["k"], NOW)
    fused = cat.merge_snapshot(target, snap, ["k"], NOW)
    assert sorted(map(tuple, two_step.collect()), key=repr) == sorted(map(tuple, fused.collect()), key=repr)


def test_first_per_key_and_append(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, None), ("b", 2, None)], "k string, o int, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], [F.col("o")]).collect()}
    assert got == {"a": "y", "b": None}
    assert append_batches(df, df).count() == 8


def test_read_pages_keeps_allowed_hosts_once_per_url(spark):
    t1, t2 = dt.datetime(2026, 9, 1), dt.datetime(2026, 10, 1)
    pages = spark.createDataFrame(
        [
            (1, "https://shop.test/a", t1, 200), (2, "https://shop.test/a", t2, 200),
            (3, "https://m.shop.test/b", t1, 200), (4, "https://notshop.test/c", t1, 200),
            (5, "https://shop.test.mirror.test/d", t1, 200), (6, "https://shop.test/e", t1, 404),
        ],
        "fetch_id long, url string, fetched_at timestamp_ntz, status int",
    )
    got = {r.url: r.fetch_id for r in read_pages(pages, ["shop.test"]).collect()}
    assert got == {"https://shop.test/a": 2, "https://m.shop.test/b": 3}


def test_sinks_and_scan(spark):
    run = new_run_dir(spark, "sinks")
    like = spark.createDataFrame([], "id string, n long")
    stage_batch(spark.createDataFrame([("a", 1)], "id string, n int"), f"{run}/stage", like)
    stage_batch(spark.createDataFrame([("b", 2)], "id string, n long"), f"{run}/stage", like, "append")
    assert scan_table(spark, f"{run}/stage").count() == 2
    clear_stage(spark, f"{run}/stage", like)
    assert scan_table(spark, f"{run}/stage").count() == 0
    assert write_evidence(spark.createDataFrame([], "id string"), f"{run}/none") == 0
    assert write_evidence(spark.createDataFrame([("x",)], "id string"), f"{run}/some") == 1
    assert scan_table(spark, "SELECT 1 AS one").first().one == 1
    alerts = spark.createDataFrame([("k", "1", "#c", "t")], "kind string, ref string, channel string, text string")
    write_alerts(alerts, f"{run}/outbox")
    write_alerts(alerts, f"{run}/outbox")
    assert scan_table(spark, f"{run}/outbox").count() == 2


def test_monitor_runs_is_empty_without_overdue_or_failed(spark):
    pipes = spark.createDataFrame([("p", False)], "dag_id string, is_paused boolean")
    runs = spark.createDataFrame([], "id long, dag_id string, run_id string, state string, start_date timestamp")
    tasks = spark.createDataFrame(
        [], "id long, dag_id string, run_id string, task_id string, state string, start_date timestamp, "
        "execution_date timestamp, log_url string",
    )
    assert monitor_runs(pipes, runs, tasks, dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)).count() == 0
