"""Event loading operators: normalization, cursor, staging and replace-by-id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martops.functions.events import (
    event_time,
    field,
    join_recipients,
    json_as_text,
    json_string_value,
    rfc2822,
    subdocument_json,
)
from martops.sources.event_pages import page_entries

#: Event fields that the loaded table is made from.
EVENT_FIELDS = ("id", "event", "recipient", "recipients", "url", "ip", "timestamp", "envelope", "message")
EVENT_COLUMNS = ["id", "event", "recipient", "url", "ip", "timestamp", "envelope", "message"]

# Tie-break order among rows of one id with equal timestamps (NULL lowest).
TIE_BREAK = ["event", "recipient", "url", "ip", "envelope", "message"]


def normalize_events(entries: DataFrame, flat_col: str = "flat", keep: tuple = ()) -> DataFrame:
    """Project flattened event objects onto the loaded table's eight columns.

    Extra input columns (page_id, pos, fetched_at, ...) are kept in front, the
    reason for a rejection only if ``keep`` names it.
    """
    flat = F.col(flat_col)
    extra = [c for c in entries.columns if c != flat_col and (c != "reason" or c in keep)]
    return entries.select(
        *extra,
        json_as_text(field(flat, "id")).alias("id"),
        json_as_text(field(flat, "event")).alias("event"),
        join_recipients(field(flat, "recipient"), field(flat, "recipients")).alias("recipient"),
        json_string_value(field(flat, "url")).alias("url"),
        json_string_value(field(flat, "ip")).alias("ip"),
        event_time(field(flat, "timestamp")).alias("timestamp"),
        subdocument_json(flat, "envelope").alias("envelope"),
        subdocument_json(flat, "message").alias("message"),
    )


def valid_events(pages: DataFrame, keep: tuple = (), precedence: str = "last") -> DataFrame:
    """Normalized rows of every valid entry of the usable pages: page_id, pos, keep..., columns."""
    return normalize_events(page_entries(pages, keep, precedence, EVENT_FIELDS).where(F.col("reason").isNull()))


def high_water_mark(target: DataFrame, ts_col: str = "timestamp", initial: dt.datetime | None = None) -> DataFrame:
    """One row: mark (latest loaded time cut to the second, or ``initial``) and
    begin_param, the mark as the event API's RFC 2822 begin text."""
    latest = F.max(F.col(ts_col))
    mark = F.date_trunc("second", latest).cast("timestamp_ntz")
    if initial is not None:
        mark = F.coalesce(mark, F.lit(initial).cast("timestamp_ntz"))
    return target.agg(mark.alias("mark")).select("mark", rfc2822(F.col("mark")).alias("begin_param"))


def events_since(events: DataFrame, mark: Column, lookback: dt.timedelta | None = None) -> DataFrame:
    """Events at or after the mark (inclusive), optionally reaching back ``lookback``."""
    lower = mark if lookback is None else mark - F.lit(lookback)
    return events.where(F.col("timestamp") >= lower)


def latest_per_id(events: DataFrame) -> DataFrame:
    """One row per id: greatest timestamp, then greatest of the other columns
    compared in order as text with NULL lowest. Exact repeats count once.

    A single aggregation with map-side partial max, so a hot id never gathers
    its rows in one place before reduction.
    """
    order = F.struct(*[F.col(c) for c in ["timestamp"] + TIE_BREAK])
    best = events.groupBy("id").agg(F.max(order).alias("_best"))
    return best.select("id", *[F.col("_best")[c].alias(c) for c in ["timestamp"] + TIE_BREAK]).select(
        *EVENT_COLUMNS
    )


def replace_by_key(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then add every batch row.

    Duplicates inside the batch survive; NULL keys never match.
    """
    batch_keys = batch.select(*keys).dropDuplicates()
    kept = target.join(batch_keys, on=keys, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))


def stage_events(pages: DataFrame, target: DataFrame, initial: dt.datetime | None = None) -> DataFrame:
    """The batch the next load inserts: valid events at or after the target's
    cursor, one row per id."""
    mark = high_water_mark(target, initial=initial).select("mark").scalar()
    return latest_per_id(events_since(valid_events(pages), mark))


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The first row of each key by an explicit order (a deterministic lookup
    match). One aggregation with map-side partial min, so a hot key never
    gathers its rows in one task."""
    cols = [c for c in df.columns]
    order = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_by)])
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_first"))
    return best.select(*[F.col("_first")[c].alias(c) for c in cols])


def append_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


DAY_COL = "day"
