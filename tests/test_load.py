"""Worker load and failure streaks against plain Python. All tasks and runs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from martops.operators.load import failure_streaks, peak_load, running_intervals

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)
TASKS = "id long, hostname string, state string, start_date timestamp, end_date timestamp"
RUNS = "id long, dag_id string, state string, execution_date timestamp"


def brute_peaks(tasks):
    by_host = defaultdict(list)
    for _, host, state, start, end in set(tasks):
        end = AS_OF if end is None and state == "running" else end
        if host is not None and start is not None and end is not None and start < end:
            by_host[host].append((start, end))
    out = {}
    for host, spans in by_host.items():
        day = min(s for s, _ in spans).replace(hour=0, minute=0, second=0, microsecond=0)
        while day < max(e for _, e in spans):
            after = day + dt.timedelta(days=1)
            instants = sorted({max(s, day) for s, e in spans if s < after and e > day})
            if instants:
                load = [(sum(s <= t < e for s, e in spans), t) for t in instants]
                peak = max(n for n, _ in load)
                out[host, day.date()] = (peak, min(t for n, t in load if n == peak))
            day = after
    return out


def found_peaks(spark, tasks):
    rows = peak_load(running_intervals(spark.createDataFrame(tasks, TASKS), AS_OF)).select("*", F.unix_micros("peak_at").alias("us")).collect()
    start = dt.datetime(1970, 1, 1, tzinfo=UTC)
    found = {(r.hostname, r.day): (r.peak, start + dt.timedelta(microseconds=r.us)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_peaks_with_ties_and_midnights(spark):
    rng = random.Random(1)
    base = dt.datetime(2026, 11, 1, tzinfo=UTC)
    tasks = []
    for i in range(600):
        start = base + dt.timedelta(minutes=30 * rng.randrange(0, 480))
        end = rng.choice([None, start, start + dt.timedelta(minutes=30 * rng.randrange(0, 100)), start + dt.timedelta(days=3)])
        tasks.append((i, rng.choice(["w1", "w1", "w2", "W2", None]), rng.choice(["running", "success", None]), start if rng.random() < 0.95 else None, end))
    midnight = base + dt.timedelta(days=2)
    tasks += [(9001, "quiet", "success", base, midnight), (9002, "quiet", "success", midnight, midnight + dt.timedelta(microseconds=1))]
    tasks += [(9003, "old", "running", AS_OF + dt.timedelta(days=1), None), (9004, "before", "success", dt.datetime(1969, 12, 31, 23, tzinfo=UTC), dt.datetime(1970, 1, 2, tzinfo=UTC))]
    assert found_peaks(spark, tasks + tasks[:50]) == brute_peaks(tasks)
    assert found_peaks(spark, tasks[:0]) == {}


def brute_streaks(runs):
    out = []
    by_dag = defaultdict(list)
    for run_id, dag, state, at in runs:
        if state in ("success", "failed"):
            by_dag[dag].append((at, run_id, state))
    for dag, found in by_dag.items():
        series = [(state, list(g)) for state, g in groupby(sorted(found), key=lambda r: r[2])]
        for k, (state, g) in enumerate(series):
            if state == "failed":
                out.append((dag, g[0][1], g[-1][1], len(g), k + 1 < len(series)))
    return sorted(out)


@pytest.mark.parametrize("piece", [None, "0", "unix_micros(execution_date)"])
def test_streaks_do_not_depend_on_pieces(spark, piece):
    rng = random.Random(2)
    base = dt.datetime(2026, 11, 1, tzinfo=UTC)
    states = ["failed", "failed", "failed", "success", "running", None, "queued"]
    runs = [(i, rng.choice(["a", "a", "a", "A", "b"]), rng.choice(states), base + dt.timedelta(hours=6 * rng.randrange(60))) for i in range(500)]
    runs += [(1000 + i, "never", "failed", base + dt.timedelta(days=i)) for i in range(5)]
    rows = failure_streaks(spark.createDataFrame(runs, RUNS), F.expr(piece) if piece else None).collect()
    assert sorted((r.dag_id, r.first_run, r.last_run, r.runs, r.recovered) for r in rows) == brute_streaks(runs)
    assert all(r.failed_from <= r.failed_to for r in rows)
