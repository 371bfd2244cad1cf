"""URL filter and nearest neighbours on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from martops.llm import neighbours, url_filter


def test_url_rules_and_model(spark):
    urls = [f"https://shop{k}.example.org/en/{2000 + k}.html" for k in range(200)] + [f"http://x{k}.example.com/de/{k}?spam=1" for k in range(200)]
    odd = [None, "", "no scheme", "HTTP://EN.Example.ORG/en/1x?q", "https://org", "https://notorg/x", "ftp://a.com/fr/#x", "https://shop7.example.net/en/2007.html", "http://x7.example.net/de/7?spam=1"]
    pages = spark.createDataFrame(list(enumerate([*urls, *odd])), "page_id long, url string")
    rows = {r.page_id - len(urls): r for r in url_filter.judge_urls(pages).collect()}
    assert len(rows) == len(urls) + len(odd)
    assert [(rows[k].host, rows[k].path, rows[k].rule) for k in range(7)] == [
        ("", "", None), ("", "", None), ("", "", None), ("en.example.org", "/en/1x", "example.org/en/1"), ("org", "", None), ("notorg", "/x", None), ("a.com", "/fr/", "com/fr/"),
    ]
    assert [rows[k].verdict for k in (0, 1, 3, 6, 7, 8)] == ["block", "block", "block", "allow", "allow", "block"]


def test_url_ratio_counts_every_context(spark):
    """Varied slugs have more contexts than any fixed table holds apart; ratios equal those of plain counting."""
    rng = random.Random(5)
    slug = lambda letters: "".join(rng.choice(letters) for _ in range(60))
    urls = [f"http://a.org/{slug('abcdefghijklmnop0123')}" for _ in range(2000)] + [f"http://b.com/de/{slug('klmnopqrstuvwxyz4567')}" for _ in range(2000)]
    asked = [f"http://c.net/{slug('abcdefghijklmnopqrstuvwxyz')}" for _ in range(20)]
    pages = spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id long, url string")
    held = {r.page_id for r in pages.where(url_filter.held_out(F.col("url"))).collect()}

    def contexts(url):
        padded = [None] * 5 + list(url.encode())
        return [[(tuple(padded[i - k : i]), padded[i]) for k in range(6)] for i in range(5, len(padded))]

    pairs, alone = (Counter(), Counter()), (Counter(), Counter())
    for i, url in enumerate(urls):
        for found in contexts(url) if i not in held else ():
            pairs[i >= 2000].update(found)
            alone[i >= 2000].update(context for context, _ in found)
    ratios = {r.page_id: r.ratio for r in url_filter.judge_urls(pages).where(F.col("page_id") >= len(urls)).collect()}
    for i, url in enumerate(asked):
        total = 0.0
        for found in contexts(url):
            chance = [1 / 256, 1 / 256]
            for pair in found:
                chance = [(pairs[s][pair] + 2 * chance[s]) / (alone[s][pair[0]] + 2) for s in (0, 1)]
            total += math.log(chance[0] / chance[1])
        assert math.isclose(ratios[len(urls) + i], total / len(url), abs_tol=1e-9)


def test_urls_without_any_rule(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, None)], "page_id long, url string")
    assert {r.page_id: (r.verdict, r.ratio) for r in url_filter.judge_urls(pages).collect()} == {1: ("allow", 0.0), 2: ("block", 0.0)}


def test_url_filter_without_rows(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] + [1.0] * 15)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 100))
    hits = []
    for query, near in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        assert len(near) == 10 and np.allclose([s for _, s in near], distance[[i for i, _ in near]])
        hits.append(len({i for i, _ in near} & set(best)) / 10)
    assert np.mean(hits) >= 0.9
    assert [i for i, _ in found[100]] == list(range(101, 111))


def test_neighbours_inside_a_tight_cluster(spark):
    """Thousands of nearly equal vectors share all symbols; the last part of the strings still tells them apart."""
    rng = np.random.default_rng(2)
    tight = rng.normal(size=64) + 0.001 * rng.normal(size=(6000, 64))
    vectors = np.concatenate((tight, rng.normal(size=(2000, 64)))).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found: dict[int, set] = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = {True: [], False: []}
    for query, near in found.items():
        distance = ((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits[query < 6000].append(len(near & set(np.argsort(distance)[:10].tolist())) / 10)
    assert np.mean(hits[True]) >= 0.9 and np.mean(hits[False]) >= 0.9


def test_few_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.score) for r in neighbours.nearest(frame, F.lit(True)).orderBy("query_id").collect()] == [(1, 1.0), (0, 1.0)]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0
