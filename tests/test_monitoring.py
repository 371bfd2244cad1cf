"""Run monitoring: the overdue boundary, last-task choice and quantiles."""

from __future__ import annotations

import datetime as dt

from martops.operators.monitor import active_runs, last_task_per_run, overdue_runs
from martops.plans import monitoring

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)


def test_twenty_minute_boundary_is_inclusive_and_paused_pipelines_drop(spark):
    runs = spark.createDataFrame(
        [
            (1, "p", "running", AS_OF - dt.timedelta(minutes=19, seconds=59)),
            (2, "p", "running", AS_OF - dt.timedelta(minutes=20)),
            (3, "paused", "running", AS_OF - dt.timedelta(hours=1)),
            (4, "unknown", "running", AS_OF - dt.timedelta(hours=1)),
            (5, "p", "running", None),
        ],
        "id long, dag_id string, state string, start_date timestamp",
    )
    dags = spark.createDataFrame([("p", False), ("paused", True)], "dag_id string, is_paused boolean")
    got = [r.id for r in overdue_runs(active_runs(runs, dags), AS_OF).collect()]
    assert got == [2]


def test_last_task_prefers_latest_start_then_task_id_and_keeps_runs_without_tasks(spark):
    t0 = dt.datetime(2026, 11, 30, tzinfo=UTC)
    runs = spark.createDataFrame([(1, "p", "r1"), (2, "p", "r2")], "id long, dag_id string, run_id string")
    tasks = spark.createDataFrame(
        [
            (10, "p", "r1", "a", t0, t0, "l1"),
            (11, "p", "r1", "b", t0, t0, "l2"),
            (12, "p", "r1", "c", None, t0, "l3"),
            (11, "p", "r1", "b", t0, t0, "l2"),
        ],
        "id long, dag_id string, run_id string, task_id string, start_date timestamp, execution_date timestamp, log_url string",
    )
    got = {r.id: r.task_id for r in last_task_per_run(runs, tasks).collect()}
    assert got == {1: "b", 2: None}


def test_alert_outbox_kinds_and_channels(spark, sf001):
    out = monitoring.alert_outbox(spark, sf001).collect()
    kinds = {r.kind for r in out}
    assert kinds <= {"overdue", "task_failed", "quality"}
    assert all(r.channel == ("#dq-alerts" if r.kind == "quality" else "#airflow-alerts") for r in out)
    assert len({(r.kind, r.ref) for r in out}) == len(out)
    n = (
        monitoring.monitor_overdue_runs(spark, sf001).count()
        + monitoring.task_failure_alerts(spark, sf001).count()
    )
    assert sum(r.kind != "quality" for r in out) == n
