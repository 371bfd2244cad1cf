"""Paged reader of the e-mail event API as a Spark data source.

The API returns events ascending from a ``begin`` time, at most ``page_size``
per request. A full page is followed by a request from its last event's
second (so events of that second come again); a short or empty page ends the
read. Requests are made by a caller-supplied ``fetch_page(domain, begin,
limit, after)`` returning a ``Reply``, so the network client stays outside the
library; any status but 200 ends the read with an error. ``after`` is None, or
the last event already received when a full page lies inside one second: then
the time cursor cannot advance and the request must continue after that event
(the API's paging token serves this).

The time range is cut into half-open slices, one input partition each, so
many executors page through the log in parallel; each keeps only events of
its own slice. Within a slice, page-boundary repeats are kept, as a paged
read returns them; the distinct events are the same for any slicing. If even
the continuation does not move forward, the read raises ``StalledPage``
rather than request the same page forever.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Callable, Iterator
from email import utils
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from martops.functions.events import with_flat
from martops.functions.json_walk import flatten_text
from martops.operators.events import normalize_events

SCHEMA = "domain string, slice int, page int, pos int, timestamp double, item string"
SOURCE_NAME = "martops_event_log"


class Reply(NamedTuple):
    """What the API sent back: its status and the page's events as JSON texts."""

    status: int
    events: list[str]


class RejectedRequest(RuntimeError):
    """The API replied with a status other than 200."""


class StalledPage(RuntimeError):
    """A full page inside one second: paging from its last second cannot advance."""


def begin_text(epoch_second: int) -> str:
    """An epoch second as the API's RFC 2822 begin text (UTC, '-0000')."""
    moment = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch_second)
    return utils.format_datetime(moment)


class _Slice(InputPartition):
    def __init__(self, domain: str, index: int, lo: int, hi: int):
        super().__init__(index)
        self.domain, self.index, self.lo, self.hi = domain, index, lo, hi


def event_seconds(item: str) -> float | None:
    """When an event happened: its last ``timestamp`` at any depth, to the microsecond; None without a number there."""
    _, names, values = flatten_text(item)
    try:
        return round(float(dict(zip(names or [], values or [], strict=True))["timestamp"]), 6)
    except (KeyError, ValueError):
        return None


def page_through(fetch: Callable[..., Reply], domain: str, lo: int, hi: int, page_size: int) -> Iterator[tuple[int, int, float, str]]:
    """Yield (page, pos, timestamp, item) for events in [lo, hi) seconds."""
    cursor, page, after = lo, 0, None
    while True:
        reply = fetch(domain, begin_text(cursor), page_size, after)
        if reply.status != 200:
            raise RejectedRequest(f"{domain}: status {reply.status} for events from {begin_text(cursor)}")
        times = [event_seconds(item) for item in reply.events]
        for pos, (ts, item) in enumerate(zip(times, reply.events, strict=True)):
            if ts is not None and lo <= ts < hi:
                yield page, pos, ts, item
        if len(reply.events) < page_size:
            return
        last = max((math.floor(ts) for ts in times if ts is not None), default=cursor)
        if last >= hi:
            return
        if last > cursor:
            cursor, after = last, None
        elif after is not None and reply.events[-1] == after:
            raise StalledPage(f"{domain}: paging does not advance past second {cursor}")
        else:
            # A full page inside one second: continue after its last event.
            after = reply.events[-1]
        page += 1


class _Reader(DataSourceReader):
    def __init__(self, options: dict, fetch):
        self.fetch = fetch
        self.domains = json.loads(options["domains"])
        self.begin = int(options["begin"])
        self.end = int(options["end"])
        self.slices = int(options.get("slices", "8"))
        self.page_size = int(options.get("page_size", "300"))

    def partitions(self):
        step = max(1, math.ceil((self.end - self.begin) / self.slices))
        parts = []
        for d in self.domains:
            for lo in range(self.begin, self.end, step):
                parts.append(_Slice(d, len(parts), lo, min(lo + step, self.end)))
        return parts

    def read(self, partition: _Slice):
        for page, pos, ts, item in page_through(self.fetch, partition.domain, partition.lo, partition.hi, self.page_size):
            yield (partition.domain, partition.index, page, pos, ts, item)


def fetched_events(log: DataFrame) -> DataFrame:
    """Rows of ``read_event_log`` as domain and the loaded table's columns, each event once."""
    flat = with_flat(log.select("domain", "item"), "item").where(F.col("flat").isNotNull())
    return normalize_events(flat.select("domain", "flat")).where(F.col("timestamp").isNotNull()).distinct()


def read_event_log(
    spark: SparkSession,
    fetch_page: Callable[..., Reply],
    domains: list[str],
    begin: dt.datetime,
    end: dt.datetime,
    slices: int = 8,
    page_size: int = 300,
) -> DataFrame:
    """Read every domain's events with timestamps in [begin, end) (UTC)."""

    class EventLog(DataSource):
        @classmethod
        def name(cls):
            return SOURCE_NAME

        def schema(self):
            return SCHEMA

        def reader(self, schema):
            return _Reader(self.options, fetch_page)

    def epoch(t: dt.datetime) -> int:
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return math.floor(t.timestamp())

    spark.dataSource.register(EventLog)
    return (
        spark.read.format(SOURCE_NAME)
        .option("domains", json.dumps(domains))
        .option("begin", str(epoch(begin)))
        .option("end", str(epoch(end)))
        .option("slices", str(slices))
        .option("page_size", str(page_size))
        .load()
    )
