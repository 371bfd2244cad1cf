"""E-mail event queries: unpacking API pages, validation, normalization,
cursor, staging, replace-by-id loading and event-table diagnostics.

All take ``(spark, folder)`` where ``folder`` holds ``event_pages.parquet``
(raw API responses) and ``mail_events.parquet`` (the loaded event table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martops.functions.events import event_time, field, json_string_value, null_to_empty
from martops.functions.long_texts import small_batches
from martops.operators.checks import missing_rows
from martops.operators.estimates import missing_share
from martops.operators.events import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    events_since,
    high_water_mark,
    latest_per_id,
    normalize_events,
    replace_by_key,
    stage_events,
    valid_events,
)
from martops.session import new_run_dir, read_table, stored
from martops.sources import event_pages as pages_src

# First cursor when the loaded table is empty.
INITIAL_MARK = dt.datetime(2026, 9, 1)
# Completeness cut-off: fetched events dated before this day must be loaded.
COMPLETENESS_AS_OF = dt.date(2026, 11, 28)


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(pages_src.PAGE_SCHEMA).parquet(f"{folder.rstrip('/')}/event_pages.parquet")


def _target(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mail_events")


def unpack_event_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event object of each usable API page: page_id, pos, item."""
    return pages_src.unpack_event_pages(_pages(spark, folder))


def invalid_event_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and event objects that loading rejects, with the reason."""
    return pages_src.invalid_event_pages(_pages(spark, folder))


def flatten_event_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each event object's flattened names with their values as JSON text."""
    entries = pages_src.flattened_entries(_pages(spark, folder))
    return entries.select("page_id", "pos", F.explode("flat").alias("name", "value"))


def normalize_mail_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid event objects projected onto the loaded table's columns."""
    return valid_events(_pages(spark, folder))


def suppressed_addresses(loaded: DataFrame, pages: DataFrame) -> DataFrame:
    """Addresses that should get no more mail: address, reasons and since.

    Complaints and unsubscribes block in both inputs, failures only where the
    raw event calls them permanent. The address is the first recipient, in lower
    case; events without one are ignored.
    """
    entries = pages_src.page_entries(pages, fields=(*EVENT_FIELDS, "severity")).where(F.col("reason").isNull())
    permanent = F.coalesce(json_string_value(field(F.col("flat"), "severity")) == "permanent", F.lit(False))
    fetched = normalize_events(entries.withColumn("permanent", permanent))
    columns = ["event", "recipient", "timestamp", "permanent"]
    events = fetched.select(*columns).unionByName(loaded.withColumn("permanent", F.lit(False)).select(*columns))
    blocking = events.where(F.col("event").isin("complained", "unsubscribed") | ((F.col("event") == "failed") & F.col("permanent")))
    pieces = F.transform(F.split("recipient", "[|]"), lambda piece: F.regexp_replace(piece, r"^\s+|\s+$", ""))
    address = F.lower(F.get(F.filter(pieces, lambda piece: piece != ""), F.lit(0)))
    return blocking.withColumn("address", address).where(F.col("address").isNotNull()).groupBy("address").agg(
        F.array_sort(F.collect_set("event")).alias("reasons"), F.min("timestamp").alias("since")
    )


def mail_suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses blocked by complaints, unsubscribes and permanent failures."""
    return suppressed_addresses(_target(spark, folder), _pages(spark, folder))


def event_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The load cursor: latest loaded time (whole second) and its API begin text."""
    return high_water_mark(_target(spark, folder), initial=INITIAL_MARK)


def stage_event_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid fetched events at or after the cursor, one row per id."""
    return stage_events(_pages(spark, folder), _target(spark, folder), initial=INITIAL_MARK)


def replace_events_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows replaced by id with every fetched row (no cursor, no dedup)."""
    batch = valid_events(_pages(spark, folder)).select(*EVENT_COLUMNS)
    return replace_by_key(_target(spark, folder), batch, ["id"])


def ingest_events(
    spark: SparkSession,
    pages: DataFrame,
    target: DataFrame,
    output_path: str,
    quarantine_path: str,
    stage_path: str,
    initial: dt.datetime | None = INITIAL_MARK,
) -> DataFrame:
    """The whole incremental load, written out.

    1. parse and check every page once (``<stage_path>-entries``);
    2. quarantine rejected pages and entries (``quarantine_path``);
    3. stage the valid events from the target's cursor, one row per id
       (``stage_path``);
    4. replace the staged ids in the target and write the next table state to
       ``output_path`` in one write; the previous state is left untouched.
    Re-running with the same inputs rewrites the same outputs.
    """
    entries = normalize_events(pages_src.page_entries(pages, fields=EVENT_FIELDS), keep=("reason",))
    with small_batches(entries.sparkSession):
        entries.write.mode("overwrite").parquet(f"{stage_path}-entries")
    entries = spark.read.parquet(f"{stage_path}-entries")
    entries.where(F.col("reason").isNotNull()).select("page_id", "pos", "reason").write.mode("overwrite").parquet(quarantine_path)
    mark = high_water_mark(target, initial=initial).select("mark").scalar()
    latest_per_id(events_since(entries.where(F.col("reason").isNull()), mark)).write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    replace_by_key(target, staged, ["id"]).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def ingest_mail_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental event load and return the table's next state.

    The loaded table stays as it is; the next state appears in one write. A run
    that stops halfway therefore changes nothing, and the next run starts from
    the same cursor."""
    run = new_run_dir(spark, "ingest_mail_events")
    return ingest_events(spark, _pages(spark, folder), _target(spark, folder), f"{run}/mail_events", f"{run}/quarantine", f"{run}/stage")


def events_missing_from_target(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness: fetched events dated before the cut-off that the table lacks."""
    source = valid_events(_pages(spark, folder)).withColumn("report_date", F.to_date("timestamp"))
    return missing_rows(source, _target(spark, folder), ["id"], "report_date", COMPLETENESS_AS_OF)


def approx_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """About how many distinct events were fetched for each day, and how many of them the loaded table lacks."""
    with small_batches(spark):
        fetched = stored(valid_events(_pages(spark, folder)).select("id", F.to_date("timestamp").alias("day")), "fetched-ids")
    return missing_share(fetched, _target(spark, folder), "day", "id")


def events_lost_behind_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched events older than the cursor whose ids the table lacks: an
    incremental load from the cursor never inserts them."""
    target = _target(spark, folder)
    mark = target.agg(F.max("timestamp")).scalar()
    fetched = valid_events(_pages(spark, folder), keep=("fetched_at",))
    behind = fetched.where(F.col("timestamp") < mark)
    lost = behind.join(target.select("id").dropDuplicates(), "id", "left_anti")
    return lost.groupBy("id").agg(
        F.max("timestamp").alias("timestamp"), F.min("fetched_at").alias("first_fetched_at")
    )


def refetched_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids carried by more than one fetched entry, with copies and pages."""
    fetched = valid_events(_pages(spark, folder))
    agg = fetched.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("page_id").alias("pages"))
    return agg.where("copies > 1")


def stalled_event_pages(spark: SparkSession, folder: str, page_size: int = 300) -> DataFrame:
    """Full pages whose timed entries all lie in one second: paging from the
    last event's second cannot advance past them."""
    pages = _pages(spark, folder)
    entries = pages_src.page_entries(pages, keep=("domain",), fields=("timestamp",)).where("pos IS NOT NULL")
    timed = entries.select(
        "page_id", "domain", event_time(field(F.col("flat"), "timestamp")).alias("second")
    )
    agg = timed.groupBy("page_id", "domain").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("second").alias("timed"),
        F.min("second").alias("lo"),
        F.max("second").alias("hi"),
    )
    return agg.where(
        (F.col("entries") == page_size) & (F.col("timed") > 0) & (F.col("lo") == F.col("hi"))
    ).select("page_id", "domain", F.col("lo").alias("second"))


def blank_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded events with NULL url and ip shown as empty text."""
    t = _target(spark, folder)
    return t.select("id", null_to_empty(F.col("url")).alias("url"), null_to_empty(F.col("ip")).alias("ip"))


def approx_distinct_event_ids(spark: SparkSession, folder: str, rsd: float = 0.004) -> DataFrame:
    """Rows and approximate distinct ids per event type (HyperLogLog++)."""
    t = _target(spark, folder)
    return t.groupBy("event").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"),
    )


def approx_daily_recipients(spark: SparkSession, folder: str, rsd: float = 0.004) -> DataFrame:
    """Rows and approximate distinct lower-cased recipient addresses per UTC day.

    One aggregation: each row is exploded into its addresses, its first piece
    counting the row, so the hot recipient only feeds per-partition sketches.
    """
    t = _target(spark, folder).select(
        F.to_date("timestamp").alias("day"), F.split(F.lower("recipient"), r"\|", -1).alias("addrs")
    )
    pieces = t.select("day", F.posexplode_outer("addrs").alias("pos", "addr"))
    return pieces.groupBy("day").agg(
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.lit(1))).alias("events"),
        F.approx_count_distinct(F.when(F.col("addr") != "", F.col("addr")), rsd).cast("double").alias("recipients"),
    ).where(F.col("day").isNotNull())


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected pages and event objects per sending domain and reason, for
    watching the health of the event feed."""
    pages = _pages(spark, folder)
    rejected = pages_src.invalid_event_pages(pages)
    domains = pages.select("page_id", "domain")
    j = rejected.join(domains, "page_id")
    return j.groupBy("domain", "reason").agg(
        F.count_if(F.col("pos").isNull()).alias("pages"),
        F.count_if(F.col("pos").isNotNull()).alias("entries"),
    )


def event_visibility_delay(spark: SparkSession, folder: str, accuracy: int = 100_000) -> DataFrame:
    """How late events become visible to polling: per sending domain and UTC
    day of the event, the number of distinct events and the median and 95th
    percentile of seconds from the event time to the first fetch holding it.
    One aggregation per step (first fetch per event id, then a quantile
    sketch per day), both partial on the map side."""
    fetched = valid_events(_pages(spark, folder), keep=("domain", "fetched_at"))
    first = fetched.groupBy("domain", "id").agg(
        F.min("timestamp").alias("timestamp"), F.min("fetched_at").alias("first_fetch")
    )
    delay = (F.unix_micros(F.col("first_fetch").cast("timestamp")) - F.unix_micros(F.col("timestamp").cast("timestamp"))) / F.lit(1e6)
    per = first.select("domain", F.to_date("timestamp").alias("day"), delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return per.groupBy("domain", "day").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "domain", "day", "events", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds")
    )

# Reference SQL (DuckDB) for the queries above, over tables registered as views.
BLANK_EVENT_FIELDS_SQL = """
SELECT id, coalesce(url, '') AS url, coalesce(ip, '') AS ip FROM mail_events
"""

EVENT_HIGH_WATER_MARK_SQL = """
SELECT mark, strftime(mark, '%a, %d %b %Y %H:%M:%S -0000') AS begin_param
FROM (SELECT coalesce(date_trunc('second', max(timestamp)), TIMESTAMP '2026-09-01 00:00:00') AS mark FROM mail_events)
"""
