"""BI catalog: replay of the sync against plain Python, and edge cases of
folder walks, creators, sources, SQL lookup, lineage, merges and purges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martops.operators import catalog as cat
from martops.operators import folders as fld
from martops.plans import catalog

NOW = dt.datetime(2026, 11, 30, 3, 0)


def _folders(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, parent_id string")


def test_walk_visits_each_folder_once_in_a_loop(spark):
    f = _folders(spark, [("a", "A", "c"), ("b", "B", "a"), ("c", "C", "b"), ("d", "D", None), ("a", "A", "c")])
    got = {r.folder_id: r.depth for r in fld.folder_subtree(spark, f, ["A"]).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}


def test_resolve_roots_statuses(spark):
    f = _folders(spark, [("1", "One", None), ("2", "Two", None), ("3", "Two", None)])
    got = {r.name: (r.status, r.folder_id) for r in fld.resolve_roots(spark, f, ["None", "One", "Two"]).collect()}
    assert got == {"None": ("missing", None), "One": ("ok", "1"), "Two": ("ambiguous", None)}


def test_unreachable_folders_orphans_and_loops(spark):
    f = _folders(spark, [("t", "T", None), ("k", "K", "t"), ("o", "O", "gone"), ("o2", "O2", "o"),
                         ("x", "X", "y"), ("y", "Y", "x"), ("z", "Z", "y")])
    got = {r.folder_id: r.reason for r in fld.unreachable_folders(spark, f).collect()}
    assert got == {"o": "orphan", "o2": "orphan", "x": "loop", "y": "loop", "z": "loop"}


def test_creator_emails_cases(spark):
    dash = spark.createDataFrame(
        [("d1", "u1"), ("d2", "u2"), ("d3", "nobody"), ("d4", "u4"), ("d5", None)], "id string, user_id string"
    )
    users = spark.createDataFrame(
        [("u1", "Ann"), ("u2", "Bob"), ("u4", "Cy")], "id string, display_name string"
    )
    # Made-up staff register rows.
    emps = spark.createDataFrame(
        [(1, "Ann", "ann@x.test", True), (2, "Bob", "bob@x.test", False), (3, "Cy", None, True), (4, "Ann", "a2@x.test", True)],
        "employee_id long, name string, email string, active boolean",
    )
    got = {r.dashboard_id: list(r.creator) for r in cat.creator_emails(dash, users, emps).collect()}
    assert got == {"d1": ["ann@x.test"], "d2": [cat.FALLBACK_EMAIL], "d3": [], "d4": [None], "d5": []}


ELEMENT = (
    "id: string, title: string, query_id: string, "
    "look: struct<query: struct<id: string, model: string, view: string>>, "
    "query: struct<id: string, model: string, view: string>, "
    "result_maker: struct<filterables: array<struct<model: string, view: string>>>"
)


def _elements(spark, rows):
    df = spark.createDataFrame(rows, f"dashboard_id string, e struct<{ELEMENT}>")
    return df.select("dashboard_id", F.col("e.id").alias("element_id"), "e")


def test_sources_and_sql_lookup_order(spark):
    look = {"query": {"id": "q_look", "model": "warehouse", "view": "v1"}}
    rows = [
        ("d", dict(id="both", title="t", query_id="q_own", look=look, query={"id": "x", "model": "other", "view": "v2"}, result_maker=None)),
        ("d", dict(id="nullmodel", title="t", query_id=None, look={"query": {"id": "q", "model": None, "view": None}},
                   query={"id": "y", "model": "warehouse", "view": "v"}, result_maker=None)),
        ("d", dict(id="filt", title="t", query_id=None, look=None, query=None,
                   result_maker={"filterables": [{"model": "m1", "view": "a"}, {"model": "m1", "view": "a"}]})),
        ("d", dict(id="none", title="t", query_id=None, look=None, query=None, result_maker={"filterables": None})),
    ]
    el = cat.element_sources(_elements(spark, rows))
    queries = spark.createDataFrame([("q_own", "SELECT 1 FROM MART.ORDERS", False)], "query_id string, sql string, failed boolean")
    got = {r.element_id: (list(r.models), r.sql, r.sql_error) for r in cat.element_sql(el, queries).collect()}
    assert got["both"] == (["warehouse"], "SELECT 1 FROM MART.ORDERS", False)
    assert got["nullmodel"] == ([None], "", False)
    assert got["filt"] == (["m1", "m1"], "", False)
    assert got["none"] == ([], "", False)


def test_lineage_substring_and_token(spark):
    queries = spark.createDataFrame([("q", "select * from mart.orders_daily", False)], "query_id string, sql string, failed boolean")
    marts = spark.createDataFrame([("ORDERS", 1), ("orders", 2), ("ORDERS_DAILY", 3)], "mart_name string, position int")
    names = cat.registered_names(marts)
    sub = cat.substring_lineage(queries.select("query_id", "sql"), names).first().marts
    tok = cat.token_lineage(queries.select("query_id", "sql"), names).first().marts
    assert list(sub) == ["ORDERS", "ORDERS_DAILY"]
    assert list(tok) == ["ORDERS_DAILY"]


def test_substring_lineage_finds_names_of_any_length(spark):
    long = "A_NAME_LONGER_THAN_ONE_WINDOW"
    names = ["", "Q", "É_1", "LINE\nBREAK", long, long + "_2", "A_NAME_LONGER_THAT_DIFFERS", "😀X", "Q", "%", "lower"]
    texts = {"a": f"select q from {long.lower()}", "b": "é_1 😀x %", "c": "", "d": "line\nbreak", "e": None}
    queries = spark.createDataFrame(list(texts.items()), "query_id string, sql string")
    registry = spark.createDataFrame(list(enumerate(names)), "position int, mart_name string")
    got = {r.query_id: r.marts for r in cat.substring_lineage(queries, registry).collect()}
    assert got == {k: [n for n in names if t is not None and n in t.upper()] for k, t in texts.items()}


def test_look_up_keeps_rows_without_a_key(spark):
    rows = spark.createDataFrame([("1", "x"), ("2", None), ("3", "gone"), ("2", None)], "id string, ref string")
    table = spark.createDataFrame([("x", 7), (None, 8)], "ref string, found int")
    got = sorted((r.id, r.ref, r.found) for r in cat.look_up(rows, table, "ref", "id").collect())
    assert got == [("1", "x", 7), ("2", None, None), ("2", None, None), ("3", "gone", None)]


def test_an_export_with_two_rows_for_one_dashboard_is_refused(spark):
    row = (NOW, "d1", "Sales")
    schema = "exported_at timestamp_ntz, id string, title string"
    cat.check_exports(spark.createDataFrame([row, row, (NOW + dt.timedelta(days=1), "d1", "Costs")], schema))
    with pytest.raises(ValueError, match="d1"):
        cat.check_exports(spark.createDataFrame([row, (NOW, "d1", "Costs")], schema))


def test_merge_snapshot_upserts_revives_and_restamps(spark):
    old = dt.datetime(2026, 1, 1)
    target = spark.createDataFrame(
        [("1", "a", old, None), ("2", "b", old, old), ("3", "c", old, None), ("4", "d", old, old)],
        "k string, v string, updated_at timestamp_ntz, replaced_at timestamp_ntz",
    )
    snap = spark.createDataFrame([("1", "A"), ("2", None), ("5", "E")], "k string, v string")
    got = {r.k: (r.v, r.updated_at, r.replaced_at) for r in cat.merge_snapshot(target, snap, ["k"], NOW).collect()}
    assert got == {
        "1": ("A", NOW, None), "2": (None, NOW, None), "5": ("E", NOW, None),
        "3": ("c", old, NOW), "4": ("d", old, NOW),
    }
    kept = {r.k: r.replaced_at for r in cat.merge_snapshot(target, snap, ["k"], NOW, restamp=False).collect()}
    assert kept["4"] == old and kept["3"] == NOW


def test_purge_matches_element_id_alone(spark):
    table = spark.createDataFrame(
        [("d1", "7", NOW), ("d2", "7", None), ("d1", "8", None)],
        "dashboard_id string, element_id string, replaced_at timestamp_ntz",
    )
    alerts = spark.createDataFrame([("7",), ("8",), (None,)], "alert_element_id string")
    got = sorted((r.alert_element_id for r in cat.purge_retired(alerts, table, "alert_element_id", "element_id").collect()), key=str)
    assert got == ["8", None] or got == [None, "8"]
