"""Licence scan against a word-by-word search. Texts are made up for the tests but for licence notices."""

from __future__ import annotations

import re

import pytest

from martops.llm import licenses
from martops.session import read_table

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def brute_places(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[1:6]) == brute_places(texts[r.doc_id]), r
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score > 0) == bool(r.labels) and r.labels == ",".join(sorted(set(r.labels.split(","))))


def test_phrases_and_notices(spark):
    mit = licenses.NOTICES[0][1]
    edited = mit.replace("free of charge", "at no cost whatsoever").replace("merge, publish", "publish")
    texts = [
        None, "", "...", "one", "Under THE\n(mit)-license", "under the mit licensed", "CC BY-NC", "cc by nc cc by nc", "x CC BY", "ünder the MIT License",
        "under the MIT License, Version 2; Apache License version 2.0", f"Some words. {mit}, and more.", f"intro {edited} end", " ".join(mit.split()[:20]),
        licenses.NOTICES[1][1] + " tail " + licenses.NOTICES[1][1], "\x00apache\x7flicense\tversion 2", "under the MIT license " * 3000 + "end " * 200_000,
    ]
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, run string, template int")
    rows = sorted(licenses.scan_licenses(docs).collect())
    check(rows, texts)
    assert [rows[k].labels for k in (11, 12, 13, 14)] == ["mit", "mit", "", "isc"]
    assert rows[11].score == 1 > rows[12].score
    assert licenses.scan_licenses(docs.union(docs)).count() == 2 * len(texts)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_every_template_finds_itself(spark):
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(licenses.NOTICES)], "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(docs).collect()}
    assert all(label in found[i] for i, (label, _) in enumerate(licenses.NOTICES))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, data_dir, name):
    texts = {r.doc_id: r.text for r in read_table(spark, f"{data_dir}/{name}", "documents").collect()}
    check(licenses.document_licenses(spark, f"{data_dir}/{name}").collect(), texts)


def test_plan_has_no_python(spark, sf001):
    plan = licenses.template_hits(read_table(spark, sf001, "documents"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "ExistingRDD" not in plan
