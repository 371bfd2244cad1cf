"""Continuous task-failure alerts with Structured Streaming.

Task instances arrive as Parquet files. Failed instances are de-duplicated on
``id`` in the streaming state store and appended to a Parquet outbox through
the file sink, whose commit log makes each alert land exactly once across
stops and restarts. The state holds one entry per failed id ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

ALERT_COLUMNS = ["id", "dag_id", "task_id", "execution_date", "try_number", "log_url"]


def failure_alerts(tasks: DataFrame) -> DataFrame:
    """Failed task instances, each id once (works on a stream or a table)."""
    return tasks.where(F.col("state") == "failed").dropDuplicates(["id"]).select(*ALERT_COLUMNS)


def start_failure_alerts(
    spark: SparkSession, landing: str, schema: T.StructType, outbox: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) appending failure alerts to ``outbox``."""
    tasks = spark.readStream.schema(schema).parquet(landing)
    writer = (
        failure_alerts(tasks)
        .writeStream.format("parquet")
        .option("path", outbox)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.parquet(outbox)
