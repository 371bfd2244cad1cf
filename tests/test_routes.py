"""Following links, people and addresses: the crawl, owner messages and the suppression list.

All pages, events and people here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from martops.plans import catalog, events, quality
from martops.sources.event_pages import PAGE_SCHEMA
WEB = "fetch_id long, url string, status int, fetched_at timestamp_ntz, html string"


def listing(cards=(), current=None, total=None):
    pages = f'<uc-pagination current="{current}" total="{total}"></uc-pagination>' if current else ""
    return "".join(f'<product-card data-product-url="{c}"></product-card>' for c in cards) + pages


def test_suppressed_addresses(spark):
    event = lambda kind, to, at, **more: {"id": "i", "event": kind, "timestamp": at, "recipient": to, **more}
    items = [
        event("failed", "Ann@Example.test", 1_800_000_000, severity="permanent"),
        event("failed", "bob@example.test", 1_800_000_000, severity="temporary"),
        event("complained", " | CARL@example.test |dora@example.test", 1_800_000_060.5),
        event("complained", "  ", 1_800_000_000),
        {"event": "complained", "recipient": "noid@example.test", "timestamp": 1},
        event("failed", "eve@example.test", 1_800_000_000, delivery={"severity": "permanent"}),
    ]
    page = (1, "d", 1, "", dt.datetime(2026, 11, 1), 200, json.dumps({"items": items}))
    pages = spark.createDataFrame([page, page, (2, "d", 2, "", dt.datetime(2026, 11, 1), 500, "")], PAGE_SCHEMA)
    early = dt.datetime(2026, 1, 1)
    loaded = [("failed", "fred@example.test", early), ("unsubscribed", "ann@example.test", early), ("unsubscribed", "gus@example.test", None), ("complained", None, early), (None, "x@example.test", early)]
    got = {r.address: (r.reasons, r.since) for r in events.suppressed_addresses(spark.createDataFrame(loaded, "event string, recipient string, timestamp timestamp_ntz"), pages).collect()}
    at = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=1_800_000_000)
    assert got == {
        "ann@example.test": (["failed", "unsubscribed"], early), "carl@example.test": (["complained"], at + dt.timedelta(seconds=60)),
        "eve@example.test": (["failed"], at), "gus@example.test": (["unsubscribed"], None),
    }


def test_owner_messages(spark):
    impacts = [("1", "e1", "M", "a"), ("1", "e2", "M", "b"), ("2", "e3", "N", "a"), ("3", "e4", "M", "a"), ("4", "e5", "M", "a")]
    frame = spark.createDataFrame(impacts, "dashboard_id string, element_id string, mart_name string, error_type string")
    creators = spark.createDataFrame([("1", ["ann@x"]), ("2", ["ann@x"]), ("3", []), ("4", [None]), ("5", ["bob@x"])], "dashboard_id string, creator array<string>")
    got = {r.recipient: (r.dashboards, r.marts) for r in quality.owner_messages(frame, creators).collect()}
    assert got == {"ann@x": (["1", "2"], ["M", "N"]), "unknown@staff.corp.test": (["3", "4"], ["M"])}
    assert quality.owner_messages(frame.limit(0), creators).count() == 0


def test_every_impacted_dashboard_is_reported_once(spark, sf001):
    rows = quality.notify_dashboard_owners(spark, sf001).collect()
    told = [d for r in rows for d in r.dashboards]
    assert sorted(told) == sorted({r.dashboard_id for r in quality.impacted_dashboards(spark, sf001).collect()})
    assert all(name in r.text for r in rows for name in (*r.dashboards, *r.marts))


def test_returned_dashboards_keep_their_alerts(spark):
    """The dashboard left with the second of three exports and came back with the third."""
    state = catalog.empty_state(spark)
    now = dt.datetime(2026, 11, 3)
    state.dashboards = spark.createDataFrame([("back", "t", [], now, None), ("gone", "t", [], now, now)], catalog.DASHBOARD_TABLE)
    state.elements = spark.createDataFrame([("back", "e1", "t", [], [], [], now, None), ("gone", "e2", "t", [], [], [], now, now)], catalog.ELEMENT_TABLE)
    alerts = spark.createDataFrame([("back", "M", "x"), ("gone", "M", "x")], catalog.DASHBOARD_ALERTS)
    on_elements = spark.createDataFrame([("e1", "M", "x"), ("e2", "M", "x")], catalog.ELEMENT_ALERTS)
    rows = catalog.catalog_tables(catalog.with_alerts(state, alerts, on_elements)).collect()
    assert sorted((r.table, r.dashboard_id, r.element_id) for r in rows if r.table.endswith("alerts")) == [("dashboard_alerts", "back", None), ("element_alerts", None, "e1")]
    assert len(rows) == 6
