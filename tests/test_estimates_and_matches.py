"""Sampled completeness, name suggestions and the spread of failures against plain Python. Names are made up for the tests."""

from __future__ import annotations

import random
import re
import unicodedata

import pytest

from martops.operators.estimates import missing_share
from martops.operators.names import similar_names
from martops.operators.spread import spread
from martops.plans import catalog, events


def plain(name):
    text = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").lower()
    return re.sub(r"\s", "", text)


def typos(a, b):
    """0 or 1 when at most one edit lies between two plain forms, by trying every edit."""
    if not a or not b:
        return None
    if a == b:
        return 0
    letters = set(b)
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    edits |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return 1 if b in edits else None


def test_names_that_differ_a_little(spark):
    rng = random.Random(3)
    left = ["Ann Lee", "José  Núñez", "a", "ab", " ", "", "Straße", "😀x", "İpek", "abcd"] + ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 6))) for _ in range(60)]
    right = ["ANN LEE ", "Anne Lee", "José Nunez", "b", "ba", "\t", "Strase", "x😀", "ipek", "abdc", "bacd", "badc"] + ["".join(rng.choice("abc ") for _ in range(rng.randrange(1, 6))) for _ in range(60)]
    found = similar_names(spark.createDataFrame(list(enumerate(left)), "l int, display_name string"), spark.createDataFrame(list(enumerate(right)), "r int, name string"))
    want = {(i, j, t) for i, a in enumerate(left) for j, b in enumerate(right) if (t := typos(plain(a), plain(b))) is not None}
    rows = [(r.l, r.r, r.typos) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_sampled_numbers_keep_their_error(spark):
    """Samples of about 5,000 keys: a standard error of 1.4%."""
    source = spark.range(300_000).selectExpr("if(id < 200000, 'large', 'small') g", "cast(id as string) k").union(spark.sql("SELECT 'few', 'x' UNION ALL SELECT NULL, 'y'"))
    target = spark.range(0, 300_000, 3).selectExpr("cast(id as string) k")
    found = {r.g: (r.fetched, r.missing) for r in missing_share(source.union(source), target.union(target), "g", "k", 5000).collect()}
    assert found["few"] == (1, 1) and len(found) == 3
    for group, size in (("large", 200_000), ("small", 100_000)):
        assert abs(found[group][0] - size) < 0.06 * size and abs(found[group][1] - size * 2 / 3) < 0.06 * size


def brute_spread(edges, origins):
    out = {}
    for origin in origins:
        frontier, distance = {origin}, 0
        while frontier:
            out |= {(origin, node): distance for node in frontier}
            frontier = {b for a, b in edges if a in frontier and (origin, b) not in out}
            distance += 1
    return out


def test_spread_ends_on_circles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "d"), ("x", "x"), ("y", "a"), ("a", "b")]
    rows = spread(spark.createDataFrame(edges, "source string, node string"), spark.createDataFrame([("a",), ("x",), ("c",), ("a",)], "node string")).collect()
    assert {(r.origin, r.node): r.distance for r in rows} == brute_spread(edges, ["a", "x", "c"]) and len(rows) == 9
