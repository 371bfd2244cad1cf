"""Mart quality queries: registry specs, duplicate checks driven by the
registry, the whole suite with evidence and alerts, and SQL assertions."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martops.operators.catalog import FALLBACK_EMAIL, registered_names, token_lineage
from martops.operators.checks import duplicate_keys, live_duplicates
from martops.operators.events import valid_events
from martops.operators.quality import (
    ERROR_TYPE,
    RESULT_SCHEMA,
    Source,
    bundled_assertions,
    check_specs as registry_specs,
    evidence_rows,
    quality_alerts,
    quality_outbox,
    quality_suite,
    run_assertions,
)
from martops.operators.spread import spread
from martops.session import new_run_dir, read_table, stored
from martops.sources.tables import write_alerts

# The mart tables of this warehouse folder; a registry row names one by its
# upper-cased table name.
MART_TABLES = ("mail_events", "dag_runs", "task_instances", "employees", "bi_dashboards")
SUITE_AS_OF = dt.date(2026, 11, 28)
MENTION = "@dq-team"


def check_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows as check specifications, flagging unusable rows."""
    return registry_specs(read_table(spark, folder, "data_marts"))


def registry_check(
    spark: SparkSession, folder: str, mart_name: str, table: str, default_keys: list[str], default_scope: str | None
) -> DataFrame:
    """Duplicate-key check of one mart with the keys and row scope of its
    registry row; the given defaults apply when the registry has no row for the
    mart. A repeated or unusable row raises ValueError."""
    specs = registry_specs(read_table(spark, folder, "data_marts")).where(F.col("mart_name") == mart_name)
    rows = specs.limit(2).collect()
    if rows and rows[0].problem is not None:
        raise ValueError(f"registry row of {mart_name} is unusable: {rows[0].problem}")
    keys, scope = (list(rows[0].keys), rows[0].predicate) if rows else (default_keys, default_scope)
    mart = read_table(spark, folder, table)
    out = duplicate_keys(mart, keys, scope)
    # Report the mart's own column names, whatever case the registry used.
    lower = {c.lower(): c for c in mart.columns}
    return out.toDF(*[lower.get(k.lower(), k) for k in keys])


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids occurring more than once in the loaded event table's scope."""
    return registry_check(spark, folder, "MAIL_EVENTS", "mail_events", ["ID"], "EVENT <> 'stored'")


def duplicate_task_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Task-instance keys occurring more than once among rows with a state."""
    return registry_check(
        spark, folder, "TASK_INSTANCES", "task_instances", ["DAG_ID", "RUN_ID", "TASK_ID"], "STATE IS NOT NULL"
    )


def duplicate_employee_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses held by more than one live, active employee."""
    return registry_check(spark, folder, "EMPLOYEES", "employees", ["EMAIL"], "DELETED_AT IS NULL AND ACTIVE")


def duplicate_live_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employee names with more than one live row, with their e-mail count."""
    emp = read_table(spark, folder, "employees")
    out = live_duplicates(emp, "name", "deleted_at", "email")
    return out.select("name", "live_rows", F.col("counted").alias("emails"))


def warehouse_marts(spark: SparkSession, folder: str) -> dict:
    """Mart name -> loader for every mart table in the folder."""
    return {t.upper(): (lambda t=t: read_table(spark, folder, t)) for t in MART_TABLES}


def warehouse_sources(spark: SparkSession, folder: str) -> dict:
    """Completeness sources: the fetched events are the source of MAIL_EVENTS."""
    events = valid_events(read_table(spark, folder, "event_pages"))
    return {"MAIL_EVENTS": Source(events.select("id", F.to_date("timestamp").alias("report_date")))}


def _last_run(spark: SparkSession, home: str) -> tuple[int, str] | None:
    try:
        return spark.read.schema("number int, run string").parquet(f"{home}/finished").agg(F.max(F.struct("number", "run"))).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def check_marts(spark: SparkSession, registry: DataFrame, marts: dict, sources: dict, home: str) -> DataFrame:
    """Run every registry check once and return the verdicts.

    A run has a folder of its own below ``home`` for evidence and verdicts. It
    is entered in ``<home>/finished`` at its end, and only the last run entered
    there counts: its evidence replaces that of earlier runs all at once, also
    for checks that now pass, and a run that stops halfway changes nothing.
    Every run adds one alert per failed check to ``<home>/outbox``.
    """
    last = _last_run(spark, home)
    run = f"{home}/runs/{uuid.uuid4().hex}"
    quality_suite(spark, registry, marts, sources, SUITE_AS_OF, f"{run}/evidence").write.parquet(f"{run}/results")
    results = spark.read.schema(RESULT_SCHEMA).parquet(f"{run}/results")
    write_alerts(quality_outbox(quality_alerts(results, MENTION)), f"{home}/outbox")
    number = last[0] + 1 if last else 1
    spark.createDataFrame([(number, run)], "number int, run string").write.mode("append").parquet(f"{home}/finished")
    return results


def current_evidence(spark: SparkSession, registry: DataFrame, home: str) -> DataFrame:
    """The violating keys of every check that failed in the last finished run."""
    last = _last_run(spark, home)
    if last is None:
        raise ValueError(f"no finished quality run below {home}")
    results = spark.read.schema(RESULT_SCHEMA).parquet(f"{last[1]}/results")
    return evidence_rows(spark, registry, results, f"{last[1]}/evidence")


def run_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run every registry check; evidence, alerts and verdicts go to a new folder."""
    registry = read_table(spark, folder, "data_marts")
    return check_marts(spark, registry, warehouse_marts(spark, folder), warehouse_sources(spark, folder), new_run_dir(spark, "quality_suite"))


def quality_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per failed quality check."""
    return quality_alerts(run_quality_suite(spark, folder), MENTION)


def run_sql_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bundled assertion folder over this warehouse's tables."""
    for t in ("employees", "dag_runs", "dags", "mail_events", "event_pages"):
        read_table(spark, folder, t).createOrReplaceTempView(t)
    return run_assertions(spark, bundled_assertions())


def failure_spread(registry: DataFrame, results: DataFrame) -> DataFrame:
    """Marts that a failed check may have spoiled: mart_name, distance and origins.

    A mart is built from those whose names are whole tokens of its source query.
    """
    sources = registry.where("mart_name IS NOT NULL AND check_sql IS NOT NULL").select(F.col("mart_name").alias("query_id"), F.col("check_sql").alias("sql"))
    edges = token_lineage(sources, registered_names(registry)).select(F.col("query_id").alias("node"), F.explode("marts").alias("source"))
    failed = results.where((F.col("passed") == F.lit(False)) & F.col("mart_name").isNotNull()).select(F.col("mart_name").alias("node"))
    return spread(edges, failed).groupBy(F.col("node").alias("mart_name")).agg(
        F.min("distance").alias("distance"), F.array_sort(F.collect_set("origin")).alias("origins")
    )


def mart_failure_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Marts spoiled by failed quality checks, directly or through marts built from other marts."""
    return failure_spread(read_table(spark, folder, "data_marts"), run_quality_suite(spark, folder))


def impacted(results: DataFrame, lineage: DataFrame) -> DataFrame:
    """Live dashboards and elements reading a mart whose check failed, with
    the error type of that check (one row per distinct combination)."""
    failed = results.where(F.col("passed") == F.lit(False)).select(
        "mart_name",
        F.when(F.col("check") == "duplicates", F.lit(ERROR_TYPE["duplicates"]))
        .otherwise(F.lit(ERROR_TYPE["missing"])).alias("error_type"),
    ).dropDuplicates()
    edges = lineage.select("dashboard_id", "element_id", F.explode("marts").alias("mart_name"))
    return edges.join(failed, "mart_name").select("dashboard_id", "element_id", "mart_name", "error_type").dropDuplicates()


def impacted_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Failed mart checks traced to the live dashboards and elements reading
    them; the dashboard and element alert tables are written beside them."""
    from martops.plans.catalog import mart_lineage

    run = new_run_dir(spark, "impacted_dashboards")
    impacted(run_quality_suite(spark, folder), mart_lineage(spark, folder)).write.parquet(f"{run}/impacts")
    impacts = spark.read.parquet(f"{run}/impacts")
    dash, els = bi_alert_tables(impacts)
    dash.write.parquet(f"{run}/dashboard_alerts")
    els.write.parquet(f"{run}/element_alerts")
    return impacts


def owner_messages(impacts: DataFrame, creators: DataFrame) -> DataFrame:
    """One message per dashboard creator about their dashboards that read failed marts.

    A dashboard without a known creator is reported to ``FALLBACK_EMAIL``.
    """
    recipient = F.coalesce(F.get("creator", F.lit(0)), F.lit(FALLBACK_EMAIL))
    told = impacts.select("dashboard_id", "mart_name").distinct().join(creators, "dashboard_id", "left").withColumn("recipient", recipient)
    lists = told.groupBy("recipient").agg(
        F.array_sort(F.collect_set("dashboard_id")).alias("dashboards"), F.array_sort(F.collect_set("mart_name")).alias("marts")
    )
    text = F.concat(F.lit("Data checks failed for "), F.array_join("marts", ", "), F.lit("; these dashboards read them: "), F.array_join("dashboards", ", "))
    return lists.withColumn("text", text)


def notify_dashboard_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Tell each dashboard creator which live dashboards read marts that failed;
    every message is also appended to an alert outbox, addressed to its recipient."""
    from martops.plans.catalog import dashboard_creators

    messages = stored(owner_messages(impacted_dashboards(spark, folder), dashboard_creators(spark, folder)), "owner-messages")
    outbox = messages.select(F.lit("dashboards").alias("kind"), F.col("recipient").alias("ref"), F.col("recipient").alias("channel"), "text")
    write_alerts(outbox, new_run_dir(spark, "outbox-dashboards"))
    return messages


def bi_alert_tables(impacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dashboard and element alert tables fed by traced failures."""
    dash = impacts.select("dashboard_id", "mart_name", "error_type").dropDuplicates()
    els = impacts.select(F.col("element_id").alias("alert_element_id"), "mart_name", "error_type").dropDuplicates()
    return dash, els


# Reference SQL (DuckDB) for the queries above, over tables registered as views.
CHECK_SPECS_SQL = r"""
WITH reg AS (SELECT DISTINCT ON (position) * FROM data_marts),
named AS (SELECT mart_name, count(*) AS n FROM reg WHERE mart_name IS NOT NULL GROUP BY mart_name)
SELECT r.position::INTEGER AS position, r.mart_name,
       CASE WHEN r.ids IS NOT NULL THEN string_split(r.ids, '|') END AS keys,
       r.exceptions AS predicate,
       r.check_sql IS NOT NULL AS has_source,
       CASE WHEN r.mart_name IS NULL THEN 'no_name'
            WHEN n.n > 1 THEN 'repeated_name'
            WHEN r.ids IS NULL THEN 'no_keys'
            WHEN list_bool_or(list_transform(string_split(r.ids, '|'), lambda k: regexp_full_match(k, '\s*'))) THEN 'empty_key'
       END AS problem
FROM reg AS r LEFT JOIN named AS n ON r.mart_name = n.mart_name
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT id FROM mail_events WHERE event <> 'stored' GROUP BY id HAVING count(*) > 1
"""

DUPLICATE_TASK_KEYS_SQL = """
SELECT dag_id, run_id, task_id FROM task_instances
WHERE state IS NOT NULL GROUP BY dag_id, run_id, task_id HAVING count(*) > 1
"""

DUPLICATE_EMPLOYEE_EMAILS_SQL = """
SELECT email FROM employees WHERE deleted_at IS NULL AND active GROUP BY email HAVING count(*) > 1
"""

DUPLICATE_LIVE_EMPLOYEES_SQL = """
SELECT name, count(*) AS live_rows, count(email) AS emails
FROM employees WHERE deleted_at IS NULL AND name IS NOT NULL
GROUP BY name HAVING count(*) > 1
"""
