"""BI catalog queries: folder tree, dashboards, elements, SQL lineage to
marts, creators, and the soft-delete sync of the dashboard and element tables.

Inputs are the catalog export tables ``bi_folders``, ``bi_dashboards``,
``bi_users``, ``bi_queries``, the staff register ``employees`` and the mart
registry ``data_marts``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martops.operators import catalog as cat
from martops.operators import folders as fld
from martops.operators.names import similar_names
from martops.session import ensure_checkpoint_dir, new_run_dir, read_table, stored

SUBTREE_ROOTS = ["Analytics", "Archive", "Loop 00"]
RESOLVE_NAMES = ["Shared", "Analytics", "Archive", "Nowhere", "Loop 00"]
LISTING_ROOTS = ["Analytics", "Sales"]
SYNC_ROOTS = ["Shared"]

STR_ARRAY = T.ArrayType(T.StringType())
DASHBOARD_TABLE = T.StructType(
    [
        T.StructField("dashboard_id", T.StringType()),
        T.StructField("dashboard_name", T.StringType()),
        T.StructField("creator", STR_ARRAY),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("replaced_at", T.TimestampNTZType()),
    ]
)
ELEMENT_TABLE = T.StructType(
    [
        T.StructField("dashboard_id", T.StringType()),
        T.StructField("element_id", T.StringType()),
        T.StructField("element_title", T.StringType()),
        T.StructField("element_model", STR_ARRAY),
        T.StructField("element_view", STR_ARRAY),
        T.StructField("element_uses_marts", STR_ARRAY),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("replaced_at", T.TimestampNTZType()),
    ]
)
DASHBOARD_ALERTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("dashboard_id", "mart_name", "error_type")]
)
ELEMENT_ALERTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("alert_element_id", "mart_name", "error_type")]
)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---- folders -------------------------------------------------------------


def resolve_root_folders(spark: SparkSession, folder: str, names: list[str] = RESOLVE_NAMES) -> DataFrame:
    """Status of each root name: ok (one folder), missing or ambiguous."""
    return fld.resolve_roots(spark, _t(spark, folder, "bi_folders"), names)


def folder_subtree(spark: SparkSession, folder: str, roots: list[str] = SUBTREE_ROOTS) -> DataFrame:
    """Resolved roots and all their descendants, each once with its depth."""
    return fld.folder_subtree(spark, _t(spark, folder, "bi_folders"), roots)


def folder_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every folder reached from a top-level folder, with depth and name path."""
    return fld.folder_paths(spark, _t(spark, folder, "bi_folders"))


def unreachable_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Folders cut off from the tree by parent loops or missing parents."""
    return fld.unreachable_folders(spark, _t(spark, folder, "bi_folders"))


def dashboards_in_subtree(spark: SparkSession, folder: str, roots: list[str] = LISTING_ROOTS) -> DataFrame:
    """Latest-export dashboards whose folder lies in the roots' subtree."""
    sub = fld.folder_subtree(spark, _t(spark, folder, "bi_folders"), roots)
    return cat.dashboards_in_folders(cat.latest_export(_t(spark, folder, "bi_dashboards")), sub)


# ---- creators ------------------------------------------------------------


def dashboard_creators(spark: SparkSession, folder: str) -> DataFrame:
    """Each latest-export dashboard's owner e-mail via BI user and staff register."""
    latest = cat.latest_export(_t(spark, folder, "bi_dashboards"))
    out = cat.creator_emails(latest, _t(spark, folder, "bi_users"), _t(spark, folder, "employees"))
    return out.select("dashboard_id", "creator")


def unmatched_bi_users(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard owners matching no single active employee by display name."""
    latest = cat.latest_export(_t(spark, folder, "bi_dashboards"))
    owned = latest.groupBy(F.col("user_id")).agg(F.countDistinct("id").alias("dashboards"))
    users = _t(spark, folder, "bi_users").select(F.col("id").alias("user_id"), "display_name")
    active = _t(spark, folder, "employees").where(F.col("active") == F.lit(True)).groupBy(
        F.col("name").alias("display_name")
    ).agg(F.count(F.lit(1)).alias("matches"))
    j = users.join(owned, "user_id").join(active, "display_name", "left")
    j = j.withColumn("matches", F.coalesce("matches", F.lit(0)).cast("long"))
    return j.where(F.col("matches") != 1).select("user_id", "display_name", "dashboards", "matches")


def suggest_creator_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Active employees who may be a dashboard owner whose name matches no one exactly."""
    owners = unmatched_bi_users(spark, folder).where("matches = 0").select("user_id", "display_name")
    staff = _t(spark, folder, "employees").where(F.col("active") == F.lit(True)).select("employee_id", "name", "email")
    return similar_names(owners, staff).select("user_id", "display_name", "employee_id", "name", "email", "typos")


# ---- elements and lineage -------------------------------------------------


def _live_elements(spark: SparkSession, folder: str) -> DataFrame:
    return cat.explode_elements(cat.latest_export(_t(spark, folder, "bi_dashboards")))


def live_dashboard_elements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each live (latest-export) dashboard."""
    return _live_elements(spark, folder).select("dashboard_id", "element_id", "dashboard_title", "element_title")


def element_sources_query(spark: SparkSession, folder: str) -> DataFrame:
    """Models and views of each live element."""
    return cat.element_sources(_live_elements(spark, folder)).select("dashboard_id", "element_id", "models", "views")


def _elements_with_sql(spark: SparkSession, folder: str, elements: DataFrame | None = None) -> DataFrame:
    el = cat.element_sources(elements if elements is not None else _live_elements(spark, folder))
    return cat.element_sql(el, _t(spark, folder, "bi_queries"))


def element_sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse SQL behind each live element (or '' / 'Error')."""
    return _elements_with_sql(spark, folder).select("dashboard_id", "element_id", "sql", "sql_error")


def _lineage(
    spark: SparkSession, folder: str, match: str, elements: DataFrame | None = None, known: DataFrame | None = None
) -> DataFrame:
    with_sql = _elements_with_sql(spark, folder, elements)
    return cat.mart_lineage(with_sql, _t(spark, folder, "bi_queries"), _t(spark, folder, "data_marts"), match, known)


def mart_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Registered marts whose names occur in each live element's SQL."""
    return _lineage(spark, folder, "substring").select("dashboard_id", "element_id", "marts")


def mart_lineage_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Registered marts equal to whole identifier tokens of each element's SQL."""
    return _lineage(spark, folder, "token").select("dashboard_id", "element_id", "marts")


def mart_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Live dashboards and elements reading each registered mart (zeros kept)."""
    edges = mart_lineage(spark, folder).select("dashboard_id", "element_id", F.explode("marts").alias("mart_name"))
    counts = edges.groupBy("mart_name").agg(
        F.countDistinct("dashboard_id").alias("dashboards"),
        F.countDistinct("dashboard_id", "element_id").alias("elements"),
    )
    names = cat.registered_names(_t(spark, folder, "data_marts")).select("mart_name").dropDuplicates()
    return names.join(counts, "mart_name", "left").select(
        "mart_name",
        F.coalesce("dashboards", F.lit(0)).cast("long").alias("dashboards"),
        F.coalesce("elements", F.lit(0)).cast("long").alias("elements"),
    )


# ---- sync -----------------------------------------------------------------


@dataclass
class CatalogState:
    """The four tables a catalog sync maintains."""

    dashboards: DataFrame
    elements: DataFrame
    dashboard_alerts: DataFrame
    element_alerts: DataFrame


def empty_state(spark: SparkSession) -> CatalogState:
    e = spark.createDataFrame
    return CatalogState(e([], DASHBOARD_TABLE), e([], ELEMENT_TABLE), e([], DASHBOARD_ALERTS), e([], ELEMENT_ALERTS))


def dashboard_snapshot(spark: SparkSession, folder: str, export: DataFrame, subtree: DataFrame) -> DataFrame:
    """Dashboards of one export in the synced subtree: dashboard_id, dashboard_name, creator."""
    inside = export.join(subtree.select("folder_id"), "folder_id", "left_semi")
    creators = cat.creator_emails(inside, _t(spark, folder, "bi_users"), _t(spark, folder, "employees"))
    return creators.select("dashboard_id", F.col("title").alias("dashboard_name"), "creator")


def element_snapshot(
    spark: SparkSession, folder: str, export: DataFrame, snapshot: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Elements of the snapshot dashboards with models, views and mart lineage."""
    dash = export.join(snapshot.select(F.col("dashboard_id").alias("id")), "id", "left_semi")
    lin = _lineage(spark, folder, "substring", cat.explode_elements(dash), known)
    return lin.select(
        "dashboard_id", "element_id", "element_title",
        F.col("models").alias("element_model"), F.col("views").alias("element_view"),
        F.col("marts").alias("element_uses_marts"),
    ).dropDuplicates(["dashboard_id", "element_id"])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # the stage does not exist yet
        return spark.createDataFrame([], schema)


def stage_and_merge(
    spark: SparkSession, state: DataFrame, snapshot: DataFrame, keys: list[str], now, stage_path: str, output_path: str
) -> DataFrame:
    """Append the snapshot's not-yet-staged rows to the stage, merge the whole
    stage into the table (written to ``output_path``), then clear the stage.
    A run stopped part-way resumes by skipping what is staged."""
    stage_schema = T.StructType([f for f in state.schema.fields if f.name not in ("updated_at", "replaced_at")])
    staged = _read_or_empty(spark, stage_path, stage_schema)
    todo = cat.skip_staged(snapshot.select(*stage_schema.names), staged, keys)
    todo.write.mode("append").parquet(stage_path)
    whole = spark.read.schema(stage_schema).parquet(stage_path)
    cat.merge_snapshot(state, whole, keys, now).write.mode("overwrite").parquet(output_path)
    spark.createDataFrame([], stage_schema).write.mode("overwrite").parquet(stage_path)
    return spark.read.parquet(output_path)


def _without_retired(alerts: DataFrame, table: DataFrame, alert_key: str, table_key: str, path: str) -> DataFrame:
    """The alerts left after dropping those of retired rows, written to ``path``."""
    cat.purge_retired(alerts, table, alert_key, table_key).write.mode("overwrite").parquet(path)
    return alerts.sparkSession.read.parquet(path)


def sync_once(
    spark: SparkSession,
    folder: str,
    state: CatalogState,
    export: DataFrame,
    now,
    subtree: DataFrame,
    run: str,
    step: int,
    with_elements: bool = True,
    known: DataFrame | None = None,
) -> CatalogState:
    """One catalog sync: stage, merge and retire dashboards, purge their alerts,
    then the same for elements (those of retired dashboards retire too).
    Tables are written under ``run`` per step. ``known`` holds the marts of every
    query, if they are already looked up."""
    snap = dashboard_snapshot(spark, folder, export, subtree)
    dash = stage_and_merge(spark, state.dashboards, snap, ["dashboard_id"], now, f"{run}/dashboard_stage", f"{run}/dashboards/{step}")
    d_alerts = _without_retired(state.dashboard_alerts, dash, "dashboard_id", "dashboard_id", f"{run}/dashboard_alerts/{step}")
    if not with_elements:
        return CatalogState(dash, state.elements, d_alerts, state.element_alerts)
    el_snap = element_snapshot(spark, folder, export, snap, known)
    els = stage_and_merge(
        spark, state.elements, el_snap, ["dashboard_id", "element_id"], now, f"{run}/element_stage", f"{run}/elements/{step}"
    )
    e_alerts = _without_retired(state.element_alerts, els, "alert_element_id", "element_id", f"{run}/element_alerts/{step}")
    return CatalogState(dash, els, d_alerts, e_alerts)


def sync_exports(
    spark: SparkSession,
    folder: str,
    roots: list[str] = SYNC_ROOTS,
    state: CatalogState | None = None,
    run: str | None = None,
    with_elements: bool = True,
) -> CatalogState:
    """Sync every export in exported_at order, with now = its exported_at.

    If any root does not resolve to exactly one folder, the state is returned
    unchanged (nothing is retired because of a lookup failure). An export with
    two different rows for one dashboard raises ValueError before any merge."""
    ensure_checkpoint_dir(spark)
    state = state or empty_state(spark)
    run = run or new_run_dir(spark, "catalog_sync")
    folders = _t(spark, folder, "bi_folders")
    resolved = fld.resolve_roots(spark, folders, roots)
    if resolved.where(F.col("status") != "ok").limit(1).count():
        return state
    subtree = fld.folder_subtree(spark, folders, roots)
    dashboards = _t(spark, folder, "bi_dashboards")
    cat.check_exports(dashboards)
    # Lineage depends on the queries alone, so it is found once for all exports.
    known = stored(cat.query_marts(_t(spark, folder, "bi_queries"), _t(spark, folder, "data_marts")), "query-marts") if with_elements else None
    times = dashboards.select("exported_at").distinct()
    for step, row in enumerate(times.orderBy("exported_at").toLocalIterator()):
        export = cat.export_at(dashboards, row.exported_at)
        state = sync_once(spark, folder, state, export, row.exported_at, subtree, run, step, with_elements, known)
    return state


def sync_bi_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard table after syncing every export from an empty start."""
    return sync_exports(spark, folder, with_elements=False).dashboards


def sync_bi_elements(spark: SparkSession, folder: str) -> DataFrame:
    """The element table after syncing every export from an empty start."""
    return sync_exports(spark, folder).elements


def catalog_tables(state: CatalogState) -> DataFrame:
    """The rows of all four catalog tables, named in ``table``; columns that a table lacks are NULL."""
    tables = {
        "dashboards": state.dashboards,
        "elements": state.elements,
        "dashboard_alerts": state.dashboard_alerts,
        "element_alerts": state.element_alerts.withColumnRenamed("alert_element_id", "element_id"),
    }
    named = [rows.select(F.lit(name).alias("table"), "*") for name, rows in tables.items()]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), named)


def sync_bi_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalog sync: the next state of the dashboard, element and both alert tables.

    Failed mart checks are traced to the dashboards of the latest export, so their
    alerts are held against the tables after the last sync: a dashboard that left
    for a while and came back keeps its alerts.
    """
    from martops.plans.quality import bi_alert_tables, impacted_dashboards

    d_alerts, e_alerts = bi_alert_tables(impacted_dashboards(spark, folder))
    return catalog_tables(with_alerts(sync_exports(spark, folder), d_alerts, e_alerts))


def with_alerts(state: CatalogState, dashboard_alerts: DataFrame, element_alerts: DataFrame) -> CatalogState:
    """``state`` with new alerts, without those of retired dashboards and elements."""
    return CatalogState(
        state.dashboards,
        state.elements,
        cat.purge_retired(dashboard_alerts, state.dashboards, "dashboard_id", "dashboard_id"),
        cat.purge_retired(element_alerts, state.elements, "alert_element_id", "element_id"),
    )


# Reference SQL (DuckDB) for the queries above, over tables registered as views.
_LATEST_SQL = """
latest AS (
    SELECT DISTINCT ON (id) * FROM bi_dashboards
    WHERE exported_at = (SELECT max(exported_at) FROM bi_dashboards)
)"""

_ELEMENTS_SQL = _LATEST_SQL + """,
el AS (SELECT id AS dashboard_id, title AS dashboard_title, unnest(dashboard_elements) AS e FROM latest),
src AS (
    SELECT dashboard_id, e.id AS element_id, e,
        CASE WHEN e.look IS NOT NULL THEN [e.look.query.model]
             WHEN e.query IS NOT NULL THEN [e.query.model]
             WHEN e.result_maker IS NOT NULL AND e.result_maker.filterables IS NOT NULL
                 THEN list_transform(e.result_maker.filterables, lambda f: f.model)
             ELSE []::VARCHAR[] END AS models,
        CASE WHEN e.look IS NOT NULL THEN [e.look.query."view"]
             WHEN e.query IS NOT NULL THEN [e.query."view"]
             WHEN e.result_maker IS NOT NULL AND e.result_maker.filterables IS NOT NULL
                 THEN list_transform(e.result_maker.filterables, lambda f: f."view")
             ELSE []::VARCHAR[] END AS views
    FROM el
),
refs AS (
    SELECT *, CASE WHEN coalesce(list_contains(models, 'warehouse'), false)
                   THEN coalesce(e.query_id, CASE WHEN e.look IS NOT NULL THEN e.look.query.id END) END AS qref
    FROM src
),
withsql AS (
    SELECT r.dashboard_id, r.element_id,
        CASE WHEN r.qref IS NULL THEN '' WHEN q.query_id IS NULL OR q.failed THEN 'Error' ELSE coalesce(q.sql, '') END AS sql,
        (r.qref IS NOT NULL AND (q.query_id IS NULL OR q.failed)) AS sql_error
    FROM refs AS r LEFT JOIN bi_queries AS q ON q.query_id = r.qref
),
names AS (
    SELECT list(mart_name ORDER BY position) AS names
    FROM (SELECT DISTINCT ON (position) * FROM data_marts) WHERE mart_name IS NOT NULL
)"""

LIVE_DASHBOARD_ELEMENTS_SQL = "WITH" + _LATEST_SQL + """
SELECT id AS dashboard_id, e.id AS element_id, title AS dashboard_title, e.title AS element_title
FROM (SELECT id, title, unnest(dashboard_elements) AS e FROM latest)
"""

ELEMENT_SOURCES_SQL = "WITH" + _ELEMENTS_SQL + """
SELECT dashboard_id, element_id, models, views FROM src
"""

ELEMENT_SQL_SQL = "WITH" + _ELEMENTS_SQL + """
SELECT dashboard_id, element_id, sql, sql_error FROM withsql
"""

MART_LINEAGE_SQL = "WITH" + _ELEMENTS_SQL + """
SELECT dashboard_id, element_id,
    CASE WHEN sql_error THEN []::VARCHAR[] ELSE list_filter(names, lambda n: contains(upper(sql), n)) END AS marts
FROM withsql, names
"""

MART_LINEAGE_TOKENS_SQL = "WITH" + _ELEMENTS_SQL + """
SELECT dashboard_id, element_id,
    CASE WHEN sql_error THEN []::VARCHAR[]
         ELSE list_filter(names, lambda n: list_contains(regexp_extract_all(upper(sql), '[A-Za-z0-9_]+'), n)) END AS marts
FROM withsql, names
"""

MART_USAGE_SQL = "WITH" + _ELEMENTS_SQL + """,
lin AS (
    SELECT dashboard_id, element_id,
        CASE WHEN sql_error THEN []::VARCHAR[] ELSE list_filter(names, lambda n: contains(upper(sql), n)) END AS marts
    FROM withsql, names
),
edges AS (SELECT dashboard_id, element_id, unnest(marts) AS mart_name FROM lin)
SELECT m.mart_name, count(DISTINCT e.dashboard_id) AS dashboards,
       count(DISTINCT (e.dashboard_id, e.element_id)) FILTER (WHERE e.dashboard_id IS NOT NULL) AS elements
FROM (SELECT DISTINCT mart_name FROM data_marts WHERE mart_name IS NOT NULL) AS m
LEFT JOIN edges AS e ON e.mart_name = m.mart_name
GROUP BY m.mart_name
"""

DASHBOARD_CREATORS_SQL = "WITH" + _LATEST_SQL + """,
act AS (SELECT name, first(email ORDER BY employee_id) AS email FROM employees WHERE active GROUP BY name)
SELECT d.id AS dashboard_id,
    CASE WHEN u.id IS NULL THEN []::VARCHAR[]
         WHEN a.name IS NULL THEN ['unknown@staff.corp.test']
         ELSE [a.email] END AS creator
FROM latest AS d
LEFT JOIN bi_users AS u ON u.id = d.user_id
LEFT JOIN act AS a ON a.name = u.display_name
"""

UNMATCHED_BI_USERS_SQL = "WITH" + _LATEST_SQL + """,
owned AS (SELECT user_id, count(DISTINCT id) AS dashboards FROM latest GROUP BY user_id),
act AS (SELECT name, count(*) AS c FROM employees WHERE active GROUP BY name)
SELECT u.id AS user_id, u.display_name, o.dashboards, coalesce(a.c, 0) AS matches
FROM bi_users AS u JOIN owned AS o ON o.user_id = u.id
LEFT JOIN act AS a ON a.name = u.display_name
WHERE coalesce(a.c, 0) <> 1
"""

RESOLVE_ROOT_FOLDERS_SQL = """
WITH names(name) AS (VALUES ('Shared'), ('Analytics'), ('Archive'), ('Nowhere'), ('Loop 00')),
f AS (SELECT DISTINCT ON (id) * FROM bi_folders)
SELECT n.name,
    CASE count(f.id) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
    CASE WHEN count(f.id) = 1 THEN min(f.id) END AS folder_id
FROM names AS n LEFT JOIN f ON f.name = n.name
GROUP BY n.name
"""

FOLDER_PATHS_SQL = """
WITH RECURSIVE f AS (SELECT DISTINCT ON (id) * FROM bi_folders),
walk(folder_id, depth, path) AS (
    SELECT id, 0, name FROM f WHERE parent_id IS NULL
    UNION ALL
    SELECT f.id, walk.depth + 1, walk.path || ' / ' || f.name FROM walk JOIN f ON f.parent_id = walk.folder_id
)
SELECT folder_id, depth::INTEGER AS depth, path FROM walk
"""


def _subtree_sql(roots: list[str]) -> str:
    names = ", ".join("'" + r.replace("'", "''") + "'" for r in roots)
    return f"""
WITH RECURSIVE f AS (SELECT DISTINCT ON (id) * FROM bi_folders),
roots AS (SELECT min(id) AS id FROM f WHERE name IN ({names}) GROUP BY name HAVING count(*) = 1),
walk(folder_id, depth, seen) AS (
    SELECT id, 0, [id] FROM roots
    UNION ALL
    SELECT f.id, walk.depth + 1, list_append(walk.seen, f.id)
    FROM walk JOIN f ON f.parent_id = walk.folder_id
    WHERE NOT list_contains(walk.seen, f.id)
),
subtree AS (SELECT folder_id, min(depth)::INTEGER AS depth FROM walk GROUP BY folder_id)"""


FOLDER_SUBTREE_SQL = _subtree_sql(SUBTREE_ROOTS) + """
SELECT folder_id, depth FROM subtree
"""

DASHBOARDS_IN_SUBTREE_SQL = _subtree_sql(LISTING_ROOTS) + """,
latest AS (
    SELECT DISTINCT ON (id) * FROM bi_dashboards
    WHERE exported_at = (SELECT max(exported_at) FROM bi_dashboards)
)
SELECT id AS dashboard_id, title FROM latest WHERE folder_id IN (SELECT folder_id FROM subtree)
"""
