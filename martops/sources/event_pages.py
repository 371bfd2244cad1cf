"""Raw event API responses: validation and unpacking into event objects.

A page is usable when its status code is 200 and its body is a JSON object
whose ``items`` key holds an array. Bodies are parsed strictly, and each entry
keeps its key order, repeated keys and number texts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martops.functions.events import FLAT_KIND, FLAT_TYPE
from martops.functions.json_walk import item_texts, page_events
from martops.functions.long_texts import text_udf

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("begin_param", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

#: Each body's entries as JSON text; NULL for a body that is not one JSON object with an ``items`` array.
body_items = text_udf(item_texts, T.ArrayType(T.StringType()), pa.list_(pa.string()))


def parse_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``items`` (array of entry texts, NULL unless usable) and ``usable``."""
    body = F.when(F.col("status_code") == 200, F.col(body_col))
    return pages.withColumn("items", body_items(body)).withColumn("usable", F.col("items").isNotNull())


def unpack_event_pages(pages: DataFrame, body_col: str = "body", keep: tuple = ()) -> DataFrame:
    """One row per entry of a usable page: page_id, pos (0-based), item (JSON text).

    ``keep`` names extra page columns to carry along (e.g. fetched_at, domain).
    """
    parsed = parse_pages(pages.select("page_id", "status_code", body_col, *keep), body_col)
    # posexplode_outer + a filter on its output keeps the body parsed once
    # (an inner generate would make Catalyst re-parse it for an inferred filter).
    exploded = parsed.select("page_id", *keep, F.posexplode_outer("items").alias("pos", "item"))
    return exploded.where(F.col("pos").isNotNull()).withColumn("pos", F.col("pos").cast("int"))


def _events_udf(precedence: str, fields: tuple | None):
    wanted = None if fields is None else frozenset(fields)
    return text_udf(lambda body: page_events(body, precedence, wanted), T.ArrayType(FLAT_TYPE), pa.list_(FLAT_KIND))


def page_entries(pages: DataFrame, keep: tuple = (), precedence: str = "last", fields: tuple | None = None) -> DataFrame:
    """Every entry of usable pages, flattened, and every rejected page.

    Columns: page_id, ``keep``, pos (NULL for a page), flat (name -> JSON text)
    and reason (NULL for a valid entry, else why loading rejects it). ``fields``
    limits ``flat`` to the names that are needed. Each body is parsed once.
    """
    body = F.when(F.col("status_code") == 200, F.col("body"))
    parsed = pages.select("page_id", "status_code", *keep, _events_udf(precedence, fields)(body).alias("events"))
    rows = parsed.select("page_id", "status_code", *keep, F.col("events").isNull().alias("rejected"), F.posexplode_outer("events").alias("pos", "event"))
    rows = rows.where(F.col("rejected") | F.col("pos").isNotNull()).select(
        "*", F.when(F.col("event.is_object"), F.map_from_arrays("event.names", "event.values")).alias("flat")
    )
    missing = lambda k: ~F.array_contains(F.map_keys("flat"), k)
    reason = (
        F.when(F.col("rejected"), F.when(F.col("status_code") != 200, F.lit("status")).otherwise(F.lit("body")))
        .when(F.col("flat").isNull(), F.lit("not_object"))
        .when(missing("id"), F.lit("missing_id"))
        .when(missing("event"), F.lit("missing_event"))
        .when(missing("timestamp"), F.lit("missing_timestamp"))
    )
    return rows.select("page_id", *keep, F.col("pos").cast("int").alias("pos"), "flat", reason.alias("reason"))


def flattened_entries(pages: DataFrame, keep: tuple = (), precedence: str = "last") -> DataFrame:
    """Entries of usable pages that are JSON objects, with ``flat``."""
    return page_entries(pages, keep, precedence).where(F.col("flat").isNotNull())


def invalid_event_pages(pages: DataFrame) -> DataFrame:
    """Quarantine rows: rejected pages (pos NULL) and rejected entries, with reasons."""
    return page_entries(pages, fields=("id", "event", "timestamp")).where(F.col("reason").isNotNull()).select("page_id", "pos", "reason")
