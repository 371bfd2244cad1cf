"""Quality checks: duplicate keys, completeness, live duplicates, the suite
and SQL assertions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martops.operators.checks import duplicate_keys, live_duplicates, missing_rows
from martops.operators.quality import RESULT_SCHEMA, Source, quality_alerts, quality_suite, run_assertions
from martops.plans import quality
from martops.session import new_run_dir

TODAY = dt.date(2026, 11, 28)


def test_duplicate_keys_group_nulls_and_respect_scope(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x"), (None, "x"), (None, "x")], "k int, s string")
    assert sorted(duplicate_keys(df, ["k"]).collect(), key=str) == sorted([(1,), (None,)], key=str)
    scoped = spark.createDataFrame([(1, "in"), (1, "out")], "k int, s string")
    assert duplicate_keys(scoped, ["k"], "s = 'in'").count() == 0


def test_live_duplicates_counts_but_does_not_decide_on_subobjects(spark):
    df = spark.createDataFrame(
        [(1, None, None), (1, None, None), (2, 5, None), (2, 5, dt.datetime(2026, 1, 1)), (None, 1, None), (None, 1, None)],
        "id int, sub int, deleted_at timestamp_ntz",
    )
    rows = live_duplicates(df, "id", "deleted_at", "sub").collect()
    assert [(r.id, r.live_rows, r.counted) for r in rows] == [(1, 2, 0)]


def test_missing_rows_keeps_repeats_and_null_keys(spark):
    y = TODAY - dt.timedelta(days=1)
    src = spark.createDataFrame(
        [(1, y), (2, y), (2, y), (None, y), (3, TODAY), (4, None)], "k int, report_date date"
    )
    mart = spark.createDataFrame([(1,), (None,), (9,)], "k int")
    got = sorted((r.k for r in missing_rows(src, mart, ["k"], "report_date", TODAY).collect()), key=str)
    assert got == sorted([2, 2, None], key=str)


def test_suite_continues_past_broken_checks_and_keeps_evidence_of_failures(spark):
    registry = spark.createDataFrame(
        [
            ("GOOD", 1, "K", None, "src"),
            ("BAD", 2, "K", None, None),
            ("GOOD", 3, "K", None, None),
            ("NOPE", 4, "K", None, None),
            ("GOOD2", 5, "NOT_A_COLUMN", None, None),
            ("GOOD3", 6, "K", "THIS IS NOT SQL ((", None),
            (None, 7, "K", None, None),
        ],
        "mart_name string, position int, ids string, exceptions string, check_sql string",
    )
    good = spark.createDataFrame([(1,), (2,)], "k int")
    bad = spark.createDataFrame([(1,), (1,)], "k int")
    marts = {"GOOD": lambda: good, "BAD": lambda: bad, "GOOD2": lambda: good, "GOOD3": lambda: good}
    src = spark.createDataFrame([(3, TODAY - dt.timedelta(days=3))], "k int, report_date date")
    root = new_run_dir(spark, "suite_test")
    res = {(r.position, r.check): r for r in quality_suite(spark, registry, marts, {"BAD": Source(src)}, TODAY, root).collect()}
    assert res[(2, "duplicates")].passed is False and res[(2, "duplicates")].violations == 1
    assert res[(2, "missing")].passed is False and res[(2, "missing")].violations == 1
    for pos in (1, 3, 4, 5, 6, 7):
        assert res[(pos, "duplicates")].error is not None and res[(pos, "duplicates")].passed is None
    assert spark.read.parquet(f"{root}/2/BAD_duplicates").count() == 1
    alerts = quality_alerts(spark.createDataFrame([tuple(res[(2, "duplicates")])], RESULT_SCHEMA), "@dq").collect()
    assert alerts[0].evidence == "TEMP.BAD_duplicates" and "@dq" in alerts[0].text and "BAD" in alerts[0].text


def test_assertion_truthiness(spark):
    got = {
        r.name: r.passed
        for r in run_assertions(
            spark,
            {
                "all_true": "SELECT true, 1",
                "zero": "SELECT true, 0",
                "null": "SELECT CAST(NULL AS INT)",
                "empty_text": "SELECT ''",
                "no_row": "SELECT 1 WHERE 1 = 0",
                "broken": "SELECT * FROM no_such_table_here",
            },
        ).collect()
    }
    assert got == {"all_true": True, "zero": False, "null": False, "empty_text": False, "no_row": False, "broken": False}


def test_run_quality_suite_on_the_warehouse(spark, sf001):
    res = quality.run_quality_suite(spark, sf001).collect()
    specs = quality.check_specs(spark, sf001).count()
    assert len(res) == 2 * specs
    by = {(r.mart_name, r.check): r for r in res if r.mart_name == "MAIL_EVENTS"}
    dup = quality.duplicate_event_ids(spark, sf001).count()
    assert by[("MAIL_EVENTS", "duplicates")].violations == dup
    from martops.plans import events

    assert by[("MAIL_EVENTS", "missing")].violations == events.events_missing_from_target(spark, sf001).count()
    for r in res:
        assert (r.error is None) == (r.passed is not None)
    assert {r.name: r.passed for r in quality.run_sql_assertions(spark, sf001).collect()}["nothing"] is False
    assert quality.quality_alert_messages(spark, sf001).where(F.col("mention") != "@dq-team").count() == 0


def test_impacted_dashboards_join_failed_checks_to_lineage(spark, sf001):
    from martops.plans import catalog

    results = quality.run_quality_suite(spark, sf001).collect()
    failed = {(r.mart_name, "Duplicates" if r.check == "duplicates" else "Unsufficient data") for r in results if r.passed is False}
    want = set()
    for r in catalog.mart_lineage(spark, sf001).collect():
        for m in r.marts:
            for mart, kind in failed:
                if m == mart:
                    want.add((r.dashboard_id, r.element_id, m, kind))
    got = {tuple(r) for r in quality.impacted_dashboards(spark, sf001).collect()}
    assert got == want


def test_evidence_follows_the_last_finished_run(spark):
    registry = spark.createDataFrame([("BAD", 1, "K|S"), ("WORSE", 2, "K")], "mart_name string, position int, ids string")
    registry = registry.selectExpr("*", "cast(null as string) exceptions", "cast(null as string) check_sql")
    twice = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, s string")
    home = new_run_dir(spark, "evidence_test")

    def evidence():
        return sorted((r.mart_name, r.evidence, r.key_values) for r in quality.current_evidence(spark, registry, home).collect())

    quality.check_marts(spark, registry, {"BAD": lambda: twice, "WORSE": lambda: twice}, {}, home)
    both = [("BAD", "TEMP.BAD_duplicates", ["1", None]), ("WORSE", "TEMP.WORSE_duplicates", ["1"])]
    assert evidence() == both
    quality.check_marts(spark, registry, {"BAD": lambda: twice.distinct(), "WORSE": lambda: twice}, {}, home)
    assert evidence() == both[1:]
    assert spark.read.parquet(f"{home}/outbox").count() == 3
    quality.check_marts(spark, registry, {}, {}, home)
    assert evidence() == []
