"""Continuous event loading with Structured Streaming.

Raw API pages arrive as Parquet files in a landing folder. Each micro-batch
quarantines rejected pages and entries and merges the valid events into a
day-partitioned event table kept under ``<output>/table``:

* rows of the starting table whose id no loaded event carries stay as they are;
* each id carried by loaded events keeps the row with the greatest timestamp
  (ties broken as in the batch loader), across all batches so far.

A ``loaded`` flag tells fetched rows from starting rows; ``read_state`` drops
it. Only the day partitions that hold an id of the batch or receive a row are
rewritten, so a batch costs in proportion to its own size. They are staged
first: a batch that is replayed after a stop puts its ready stage in place
again, whatever the stop left of the table. The result does not depend on how
pages were split into batches. There is no cursor: late events are loaded too.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martops.functions.long_texts import small_batches
from martops.operators.events import DAY_COL, EVENT_COLUMNS, EVENT_FIELDS, latest_per_id, normalize_events
from martops.operators.partitions import replace_partitions
from martops.sources.event_pages import PAGE_SCHEMA, page_entries


def initialize_table(initial: DataFrame, output: str) -> None:
    """Write the starting table as the day-partitioned state (rows not loaded)."""
    (
        initial.select(*EVENT_COLUMNS)
        .withColumn("loaded", F.lit(False))
        .withColumn(DAY_COL, F.to_date("timestamp"))
        .write.mode("overwrite")
        .partitionBy(DAY_COL)
        .parquet(f"{output}/table")
    )


def _state_schema() -> str:
    """The table's columns; a lone NULL day would tell no type."""
    kinds = {"timestamp": "timestamp_ntz"}
    return ", ".join([*[f"`{c}` {kinds.get(c, 'string')}" for c in EVENT_COLUMNS], "loaded boolean", f"{DAY_COL} date"])


def _read_state(spark: SparkSession, output: str) -> DataFrame:
    """The table's events. Rows without ``loaded`` only keep days in place that have no event left."""
    return spark.read.schema(_state_schema()).parquet(f"{output}/table").where(F.col("loaded").isNotNull())


def merge_loaded(previous: DataFrame, fetched: DataFrame) -> DataFrame:
    """Next content of the touched partitions: previous rows (with ``loaded``
    and ``day``) of those partitions without the fetched ids, plus the best
    row per fetched id among its earlier loaded rows and the fetched rows."""
    ids = fetched.select("id").dropDuplicates()
    untouched = previous.join(ids, "id", "left_anti")
    rivals = previous.where("loaded").join(ids, "id", "left_semi").select(*EVENT_COLUMNS)
    best = latest_per_id(rivals.unionByName(fetched.select(*EVENT_COLUMNS)))
    best = best.withColumn("loaded", F.lit(True)).withColumn(DAY_COL, F.to_date("timestamp"))
    return untouched.unionByName(best.select(*untouched.columns))


def touched_days(table: DataFrame, fetched: DataFrame) -> DataFrame:
    """Days that hold an id of the batch or receive one; events without a usable time live in the NULL day."""
    holding = table.select("id", DAY_COL).join(fetched.select("id").dropDuplicates(), "id", "left_semi").select(DAY_COL)
    return holding.unionByName(fetched.select(F.to_date("timestamp").alias(DAY_COL))).dropDuplicates()


def rows_of_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """The table's rows of some days. The few days go to every task: rows dealt out by day would put a whole day into one."""
    named = F.broadcast(days.withColumnRenamed(DAY_COL, "touched"))
    return table.join(named, F.col(DAY_COL).eqNullSafe(F.col("touched")), "left_semi")


def process_batch(spark: SparkSession, pages: DataFrame, batch_id: int, output: str, job: str = "load") -> None:
    """Load one micro-batch of pages into the partitioned event table.

    ``job`` names the stream that counts the batches: another one's stages are not taken for its own.
    """
    stage = f"{output}/stage/{job}/{batch_id:012d}"

    def next_days() -> DataFrame:
        entries = normalize_events(page_entries(pages, fields=EVENT_FIELDS), keep=("reason",))
        with small_batches(entries.sparkSession):
            entries.write.mode("overwrite").parquet(f"{stage}/entries")
        entries = spark.read.schema(entries.schema).parquet(f"{stage}/entries")
        rejected = entries.where(F.col("reason").isNotNull()).select("page_id", "pos", "reason")
        rejected.write.mode("overwrite").parquet(f"{output}/quarantine/{job}/{batch_id:012d}")
        fetched = entries.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
        table = _read_state(spark, output)
        days = touched_days(table, fetched)
        return merge_loaded(rows_of_days(table, days), fetched).unionByName(days, allowMissingColumns=True)

    replace_partitions(spark, f"{output}/table", stage, _state_schema(), DAY_COL, next_days)


def start_event_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the continuous event load into
    ``<output>/table``, which ``initialize_table`` must have created. A load that
    starts over needs a new checkpoint folder and a new output folder."""
    pages = spark.readStream.schema(PAGE_SCHEMA).parquet(landing)
    job = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    writer = pages.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(spark, df, batch_id, output, job)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_state(spark: SparkSession, output: str) -> DataFrame:
    """The current event table written by the stream."""
    return _read_state(spark, output).select(*EVENT_COLUMNS)
