"""Alert once for every pipeline run that is still going some time after its start.

Starts and ends of runs arrive as a stream of events. A start waits for an end
within the time allowed; when the stream's time has passed that limit without one,
the run is overdue. That is an outer join of two streams with a time range, so Spark
keeps a run only until its end or its alert, in state that survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martops.operators.monitor import ALERT_CHANNEL, active_runs, run_alert_text

EVENT_SCHEMA = "run_key long, dag_id string, run_id string, kind string, at timestamp"
ALERT_SCHEMA = "run_key long, dag_id string, run_id string, alert_at timestamp, task_id string, log_url string, channel string, text string"
#: Key of events that only tell how far the stream's time has come.
CLOCK = -1


def run_events(runs: DataFrame) -> DataFrame:
    """Start and end events of scheduler rows.

    A finished run without end time counts as ended at once; one that neither
    runs nor finished has no events.
    """
    started = runs.where(F.col("start_date").isNotNull() & F.col("state").isin("running", "success", "failed"))
    event = lambda kind, at: F.struct(F.lit(kind).alias("kind"), at.alias("at"))
    end = F.greatest(F.col("start_date"), F.col("end_date"))  # ignores a NULL end
    events = F.array(event("start", F.col("start_date")), F.when(F.col("state") != "running", event("end", end)))
    return started.select(F.col("id").alias("run_key"), "dag_id", "run_id", F.explode(events).alias("e")).where("e IS NOT NULL").select("run_key", "dag_id", "run_id", "e.*")


def clock(spark: SparkSession, now) -> DataFrame:
    """Events that move the stream's time on to ``now`` when no run starts or ends."""
    return spark.createDataFrame([(CLOCK, None, None, kind, now) for kind in ("start", "end")], EVENT_SCHEMA)


def task_reached(late: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add the task that each run had started last by ``alert_at``, and its execution_date and log_url."""
    own = tasks.select("dag_id", "run_id", "start_date", "task_id", "id", "execution_date", "log_url").join(
        late.select("dag_id", "run_id", "run_key", "alert_at"), ["dag_id", "run_id"]
    ).where(F.col("start_date") <= F.col("alert_at"))
    last = own.groupBy("run_key").agg(F.max_by(F.struct("task_id", "execution_date", "log_url"), F.struct("start_date", "task_id", "id")).alias("last"))
    return late.join(last, "run_key", "left").select(*late.columns, "last.task_id", "last.execution_date", "last.log_url")


def start_overdue_watch(
    spark: SparkSession, landing: str, pipelines: DataFrame, tasks: DataFrame, outbox: str, checkpoint: str, allowed: str = "20 minutes", delay: str = "0 seconds"
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) watching the run events in ``landing``.

    Events may arrive up to ``delay`` behind the newest one seen. Every batch
    writes its alerts to a folder of its own in ``outbox``; one that is
    replayed after a stop writes the same folder again.
    """
    events = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    side = lambda kind: events.withWatermark("at", delay).where(F.col("kind") == kind)
    starts = side("start").select("run_key", "dag_id", "run_id", F.col("at").alias("started_at"))
    ends = side("end").select(F.col("run_key").alias("ended"), F.col("at").alias("ended_at"))
    in_time = F.expr(f"run_key = ended AND ended_at >= started_at AND ended_at <= started_at + INTERVAL {allowed}")
    joined = starts.join(ends, in_time, "leftOuter").select("run_key", "dag_id", "run_id", "ended", F.expr(f"started_at + INTERVAL {allowed}").alias("alert_at"))

    def alert(batch: DataFrame, number: int) -> None:
        late = active_runs(batch.where(F.col("ended").isNull() & (F.col("run_key") != CLOCK)).drop("ended"), pipelines)
        rows = task_reached(late, tasks).withColumn("channel", F.lit(ALERT_CHANNEL)).withColumn("text", run_alert_text("overdue"))
        rows.drop("execution_date").write.mode("overwrite").parquet(f"{outbox}/{number:012d}")

    return joined.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, outbox: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.schema(ALERT_SCHEMA).option("recursiveFileLookup", "true").parquet(outbox)
