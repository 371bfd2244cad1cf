"""Pipeline-run monitoring queries over scheduler metadata tables
(``dags``, ``dag_runs``, ``task_instances``)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martops.operators.load import failure_streaks, peak_load, running_intervals
from martops.operators.monitor import (
    ALERT_CHANNEL,
    active_runs,
    failed_tasks,
    last_task_per_run,
    overdue_runs,
    run_alert_text,
)
from martops.operators.quality import quality_outbox
from martops.plans.quality import quality_alert_messages
from martops.session import new_run_dir, read_table, stored
from martops.sources.tables import write_alerts

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
THRESHOLD = dt.timedelta(minutes=20)
FINISHED = ("success", "failed")


def late_runs(spark: SparkSession, folder: str, as_of: dt.datetime, threshold: dt.timedelta) -> DataFrame:
    """Runs still running ``threshold`` after their start, with their last task."""
    dags = read_table(spark, folder, "dags")
    runs = read_table(spark, folder, "dag_runs").select("id", "dag_id", "run_id", "state", "start_date")
    tasks = read_table(spark, folder, "task_instances")
    late = overdue_runs(active_runs(runs, dags), as_of, threshold)
    with_task = last_task_per_run(late, tasks)
    return with_task.select(
        F.col("id").alias("run_key"), "dag_id", "run_id", "start_date", "task_id", "execution_date", "log_url"
    )


def monitor_overdue_runs(
    spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF, threshold: dt.timedelta = THRESHOLD
) -> DataFrame:
    """Runs still running ``threshold`` after their start; each is announced by an alert."""
    return _announced(late_runs(spark, folder, as_of, threshold), "overdue", "run_key")


def failed_task_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per failed task instance."""
    tasks = read_table(spark, folder, "task_instances")
    return failed_tasks(tasks).select("id", "dag_id", "task_id", "execution_date", "try_number", "log_url")


def task_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed task instances; each is announced by an alert."""
    return _announced(failed_task_rows(spark, folder), "task_failed", "id")


def runs_of_unknown_dags(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of pipelines missing from ``dags``, summarized per pipeline id."""
    runs = read_table(spark, folder, "dag_runs")
    dags = read_table(spark, folder, "dags").select("dag_id")
    orphan = runs.join(dags, "dag_id", "left_anti")
    return orphan.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "running").alias("running"),
        F.max("execution_date").alias("last_execution"),
    )


def runs_without_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Started runs (success, failed, running) with no task instance at all."""
    runs = read_table(spark, folder, "dag_runs").where(F.col("state").isin("success", "failed", "running"))
    tasks = read_table(spark, folder, "task_instances").select("dag_id", "run_id")
    return runs.join(tasks, ["dag_id", "run_id"], "left_anti").select(
        F.col("id").alias("run_key"), "dag_id", "run_id", "state"
    )


def _duration_seconds() -> F.Column:
    return (F.unix_micros("end_date") - F.unix_micros("start_date")) / F.lit(1e6)


def _finished(runs: DataFrame) -> DataFrame:
    return runs.where(
        F.col("state").isin(*FINISHED) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )


def dag_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline: runs by state, mean finished duration, last success end, pause flag."""
    runs = read_table(spark, folder, "dag_runs")
    dags = read_table(spark, folder, "dags").select("dag_id", "is_paused")
    finished = F.col("state").isin(*FINISHED) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    agg = runs.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(F.col("state") == s).alias(s) for s in ("success", "failed", "running", "queued")],
        F.avg(F.when(finished, _duration_seconds())).alias("mean_seconds"),
        F.max(F.when(F.col("state") == "success", F.col("end_date"))).alias("last_success_end"),
    )
    return agg.join(dags, "dag_id", "left").select(
        "dag_id", "is_paused", "runs", "success", "failed", "running", "queued", "mean_seconds", "last_success_end"
    )


def approx_run_duration_quantiles(spark: SparkSession, folder: str, rel_error: float = 0.01) -> DataFrame:
    """Approximate p50 and p95 of finished run durations per pipeline.

    A relative-error histogram: durations fall into logarithmic buckets
    (width factor ``(1+a)/(1-a)``), counted per (pipeline, bucket) with a
    map-side partial count; the bucket holding each rank is found with a
    running sum, and its midpoint is within ``a`` of every value in it. The
    state per pipeline is one count per occupied bucket, whatever its size.
    """
    gamma = (1 + rel_error) / (1 - rel_error)
    log_gamma = math.log(gamma)
    runs = _finished(read_table(spark, folder, "dag_runs")).select("dag_id", _duration_seconds().alias("d"))
    # Bucket i > 0 holds (gamma^(i-1), gamma^i]; 0 holds zero; negatives mirror.
    bucket = (
        F.when(F.col("d") == 0, F.lit(0))
        .otherwise(F.signum("d").cast("long") * (F.ceil(F.log(F.abs(F.col("d"))) / F.lit(log_gamma)) + F.lit(1 << 20)))
    )
    hist = runs.groupBy("dag_id", bucket.alias("b")).count()
    w = Window.partitionBy("dag_id").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        "dag_id", "b", "count", F.sum("count").over(w).alias("cum"), F.sum("count").over(Window.partitionBy("dag_id")).alias("n")
    )

    def value(q: float) -> F.Column:
        rank = F.ceil(F.col("n") * F.lit(q))
        b = F.min(F.when(F.col("cum") >= rank, F.col("b")))
        return b

    per = cum.groupBy("dag_id").agg(F.first("n").alias("runs"), value(0.5).alias("b50"), value(0.95).alias("b95"))

    def mid(bc: str) -> F.Column:
        i = F.abs(F.col(bc)) - F.lit(1 << 20)
        upper = F.exp(i * F.lit(log_gamma))
        return F.when(F.col(bc) == 0, F.lit(0.0)).otherwise(F.signum(bc) * F.lit(2.0) * upper / F.lit(gamma + 1))

    return per.select("dag_id", F.col("runs").cast("long").alias("runs"), mid("b50").alias("p50"), mid("b95").alias("p95"))


def peak_worker_load(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Most tasks running at once on each worker and day, and when that was."""
    return peak_load(running_intervals(read_table(spark, folder, "task_instances"), as_of))


def failed_run_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive failed runs of each pipeline and whether it has recovered."""
    return failure_streaks(read_table(spark, folder, "dag_runs"))


def run_outbox(rows: DataFrame, kind: str, ref: str) -> DataFrame:
    """Alert rows (kind, ref, channel, text) about runs or tasks, ``ref`` being their id column."""
    text = run_alert_text("overdue" if kind == "overdue" else "failed")
    return rows.select(F.lit(kind).alias("kind"), F.col(ref).cast("string").alias("ref"), F.lit(ALERT_CHANNEL).alias("channel"), text.alias("text"))


def _announced(rows: DataFrame, kind: str, ref: str) -> DataFrame:
    """``rows``, after writing one alert for each to a fresh outbox."""
    rows = stored(rows, f"monitor-{kind}")
    write_alerts(run_outbox(rows, kind, ref), new_run_dir(rows.sparkSession, f"outbox-{kind}"))
    return rows


def alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Run one monitoring pass and append all its alerts to a fresh outbox."""
    path = new_run_dir(spark, "alert_outbox")
    late = run_outbox(late_runs(spark, folder, AS_OF, THRESHOLD), "overdue", "run_key")
    failures = run_outbox(failed_task_rows(spark, folder), "task_failed", "id")
    write_alerts(late.unionByName(failures).unionByName(quality_outbox(quality_alert_messages(spark, folder))), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the queries above, over tables registered as views.
TASK_FAILURE_ALERTS_SQL = """
SELECT DISTINCT ON (id) id, dag_id, task_id, execution_date, try_number, log_url
FROM task_instances WHERE state = 'failed'
"""

RUNS_OF_UNKNOWN_DAGS_SQL = """
SELECT r.dag_id, count(*) AS runs, count(*) FILTER (WHERE r.state = 'running') AS running,
       max(r.execution_date) AS last_execution
FROM dag_runs AS r
WHERE NOT EXISTS (SELECT 1 FROM dags AS d WHERE d.dag_id = r.dag_id)
GROUP BY r.dag_id
"""

RUNS_WITHOUT_TASKS_SQL = """
SELECT r.id AS run_key, r.dag_id, r.run_id, r.state
FROM dag_runs AS r
WHERE r.state IN ('success', 'failed', 'running')
  AND NOT EXISTS (SELECT 1 FROM task_instances AS t WHERE t.dag_id = r.dag_id AND t.run_id = r.run_id)
"""

DAG_RUN_SUMMARY_SQL = """
SELECT r.dag_id, any_value(d.is_paused) AS is_paused, count(*) AS runs,
       count(*) FILTER (WHERE r.state = 'success') AS success,
       count(*) FILTER (WHERE r.state = 'failed') AS failed,
       count(*) FILTER (WHERE r.state = 'running') AS running,
       count(*) FILTER (WHERE r.state = 'queued') AS queued,
       avg((epoch_us(r.end_date) - epoch_us(r.start_date)) / 1e6)
           FILTER (WHERE r.state IN ('success', 'failed') AND r.start_date IS NOT NULL AND r.end_date IS NOT NULL)
           AS mean_seconds,
       max(r.end_date) FILTER (WHERE r.state = 'success') AS last_success_end
FROM dag_runs AS r LEFT JOIN dags AS d ON r.dag_id = d.dag_id
GROUP BY r.dag_id
"""

MONITOR_OVERDUE_RUNS_SQL = """
WITH runs AS (
    SELECT r.* FROM dag_runs AS r JOIN dags AS d ON r.dag_id = d.dag_id AND d.is_paused = false
    WHERE r.state = 'running' AND r.start_date <= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 20 MINUTE
),
tasks AS (SELECT DISTINCT ON (id) * FROM task_instances),
ranked AS (
    SELECT t.*, row_number() OVER (PARTITION BY t.dag_id, t.run_id
                                   ORDER BY t.start_date DESC NULLS LAST, t.task_id DESC) AS rn
    FROM tasks AS t
)
SELECT r.id AS run_key, r.dag_id, r.run_id, r.start_date, k.task_id, k.execution_date, k.log_url
FROM runs AS r LEFT JOIN ranked AS k ON k.dag_id = r.dag_id AND k.run_id = r.run_id AND k.rn = 1
"""

PEAK_WORKER_LOAD_SQL = """
WITH tasks AS (
    SELECT DISTINCT id, hostname, start_date AS s,
           coalesce(end_date, CASE WHEN state = 'running' THEN TIMESTAMPTZ '2026-12-01 00:00:00+00' END) AS e
    FROM task_instances
),
days AS (
    SELECT id, hostname, s, e, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
    FROM tasks WHERE hostname IS NOT NULL AND s < e
),
starts AS (SELECT DISTINCT hostname, d, greatest(s, d) AS t FROM days),
open AS (
    SELECT a.hostname, a.d, a.t, count(*) AS n
    FROM starts AS a JOIN days AS b ON a.hostname = b.hostname AND a.d = b.d AND b.s <= a.t AND a.t < b.e
    GROUP BY ALL
)
SELECT DISTINCT ON (hostname, d) hostname, d::DATE AS day, n AS peak, t AS peak_at FROM open ORDER BY hostname, d, n DESC, t
"""

FAILED_RUN_STREAKS_SQL = """
WITH ended AS (SELECT * FROM dag_runs WHERE state IN ('success', 'failed')),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY execution_date, id)
              - row_number() OVER (PARTITION BY dag_id, state ORDER BY execution_date, id) AS series
    FROM ended
),
streaks AS (
    SELECT dag_id, series, arg_min(id, (execution_date, id)) AS first_run, arg_max(id, (execution_date, id)) AS last_run,
           min(execution_date) AS failed_from, max(execution_date) AS failed_to, count(*) AS runs
    FROM numbered WHERE state = 'failed' GROUP BY dag_id, series
)
SELECT dag_id, first_run, last_run, failed_from, failed_to, runs,
       EXISTS (SELECT 1 FROM ended AS e WHERE e.dag_id = s.dag_id AND e.state = 'success'
               AND (e.execution_date, e.id) > (s.failed_to, s.last_run)) AS recovered
FROM streaks AS s
"""
