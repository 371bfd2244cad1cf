"""Pipeline-run monitoring: overdue runs, their last task, failed tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALERT_CHANNEL = "#airflow-alerts"


def active_runs(runs: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Runs of pipelines that are known and not paused."""
    live = pipelines.where(F.col("is_paused") == F.lit(False)).select("dag_id")
    return runs.join(live, "dag_id", "left_semi")


def overdue_runs(runs: DataFrame, as_of: dt.datetime, threshold: dt.timedelta = dt.timedelta(minutes=20)) -> DataFrame:
    """Running runs that started at or before ``as_of - threshold`` (inclusive).

    ``as_of`` should be time-zone aware; a naive value is taken as UTC.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    cutoff = F.lit(as_of - threshold)
    return runs.where((F.col("state") == "running") & (F.col("start_date") <= cutoff))


def last_task_per_run(runs: DataFrame, tasks: DataFrame, run_keys: tuple = ("dag_id", "run_id")) -> DataFrame:
    """Each run with its last task: latest start, NULL starts last, ties to the
    greatest task_id. Runs without tasks keep NULL task fields.

    Tasks are first cut down to the given runs with a semi join, then reduced
    with one max-by aggregation per run (partial on the map side). Exact
    repeated task rows cannot change the maximum, so they need no removal.
    """
    keys = list(run_keys)
    own = tasks.join(runs.select(*keys), keys, "left_semi")
    order = F.struct(F.col("start_date").isNotNull(), F.col("start_date"), F.col("task_id"))
    last = own.groupBy(*keys).agg(
        F.max_by(F.struct("task_id", "execution_date", "log_url"), order).alias("_last")
    )
    return runs.join(last, keys, "left").select(
        *runs.columns,
        F.col("_last.task_id").alias("task_id"),
        F.col("_last.execution_date").alias("execution_date"),
        F.col("_last.log_url").alias("log_url"),
    )


def failed_tasks(tasks: DataFrame) -> DataFrame:
    """One row per failed task instance id (exact repeats once)."""
    return tasks.where(F.col("state") == "failed").dropDuplicates(["id"])


def _fmt_time(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def run_alert_text(kind: str) -> Column:
    """Alert text naming task, pipeline, execution time and log link."""
    head = "Overdue run" if kind == "overdue" else "Task failed"
    return F.format_string(
        head + ": task %s of pipeline %s, execution %s, log %s",
        F.coalesce(F.col("task_id"), F.lit("(no task)")),
        F.col("dag_id"),
        F.coalesce(_fmt_time(F.col("execution_date")), F.lit("(none)")),
        F.coalesce(F.col("log_url"), F.lit("(none)")),
    )


def monitor_runs(
    pipelines: DataFrame, runs: DataFrame, tasks: DataFrame, as_of: dt.datetime,
    threshold: dt.timedelta = dt.timedelta(minutes=20),
) -> DataFrame:
    """Alert rows (kind, ref, channel, text) for overdue runs, each with its
    last task, and for failed task instances; empty when there are none."""
    late = last_task_per_run(overdue_runs(active_runs(runs, pipelines), as_of, threshold), tasks)
    overdue = late.select(
        F.lit("overdue").alias("kind"), F.col("id").cast("string").alias("ref"),
        F.lit(ALERT_CHANNEL).alias("channel"), run_alert_text("overdue").alias("text"),
    )
    failed = failed_tasks(tasks).select(
        F.lit("task_failed").alias("kind"), F.col("id").cast("string").alias("ref"),
        F.lit(ALERT_CHANNEL).alias("channel"), run_alert_text("failed").alias("text"),
    )
    return overdue.unionByName(failed)
