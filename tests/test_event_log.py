"""Paged event-log reader with an in-memory page function."""

from __future__ import annotations

import datetime as dt
import json
from email import utils

import pytest

from martops.sources.event_log import RejectedRequest, Reply, StalledPage, event_seconds, page_through, read_event_log


def fake_api(events):
    """A made-up event API over a fixed list of (timestamp, id)."""
    ordered = sorted(events)

    def fetch(domain, begin, limit, after=None):
        start = utils.parsedate_to_datetime(begin).timestamp()
        rows = [(t, i) for t, i in ordered if t >= start]
        if after is not None:
            last = json.loads(after)
            rows = [r for r in rows if r > (last["timestamp"], last["id"])]
        return Reply(200, [json.dumps({"id": i, "timestamp": t}) for t, i in rows][:limit])

    return fetch


def test_full_pages_refetch_their_last_second():
    fetch = fake_api([(1.0, "a"), (2.5, "b"), (3.0, "c")])
    got = [json.loads(item)["id"] for _, _, _, item in page_through(fetch, "d", 0, 10, 2)]
    assert sorted(set(got)) == ["a", "b", "c"] and got.count("b") == 2


def test_full_page_inside_one_second_continues_after_its_last_event():
    fetch = fake_api([(5.1, "a"), (5.2, "b"), (5.3, "c"), (7.0, "d")])
    got = [json.loads(item)["id"] for _, _, _, item in page_through(fetch, "x", 5, 10, 2)]
    assert set(got) == {"a", "b", "c", "d"}


def test_paging_that_never_advances_raises():
    def stuck(domain, begin, limit, after=None):
        return Reply(200, ['{"id": "a", "timestamp": 5.5}', '{"id": "b", "timestamp": 5.6}'])

    with pytest.raises(StalledPage):
        list(page_through(stuck, "x", 5, 10, 2))


def test_slices_give_the_same_distinct_events(spark):
    events = [(1_700_000_000 + 7 * k + 0.5, f"e{k}") for k in range(200)]
    begin = dt.datetime.fromtimestamp(1_700_000_000, dt.timezone.utc)
    end = begin + dt.timedelta(days=1)
    fetch = fake_api(events)
    one = read_event_log(spark, fetch, ["d"], begin, end, slices=1, page_size=30)
    many = read_event_log(spark, fetch, ["d"], begin, end, slices=7, page_size=30)
    ids = lambda df: {json.loads(r.item)["id"] for r in df.collect()}
    assert ids(one) == ids(many) == {i for _, i in events}


def test_other_status_ends_the_read():
    with pytest.raises(RejectedRequest, match="503"):
        list(page_through(lambda *_: Reply(503, []), "x", 5, 10, 2))


def test_time_of_an_event_is_its_last_one():
    assert event_seconds('{"timestamp": 1, "m": {"timestamp": 2.5}}') == 2.5
    assert event_seconds('{"m": 1}') is None and event_seconds('{"timestamp": null}') is None
