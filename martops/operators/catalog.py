"""BI catalog operators: exports, elements, sources, SQL, mart lineage,
creators, and soft-delete merges of the dashboard and element dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_MODEL = "warehouse"
FALLBACK_EMAIL = "unknown@staff.corp.test"
# Parts of mart names are looked up in SQL tokens by their first characters, as many of these as fit.
KEY_LENGTHS = (1, 2, 4, 8, 16)
TOKEN_PATTERN = "[A-Za-z0-9_]+"


def export_at(dashboards: DataFrame, when: Column | dt.datetime) -> DataFrame:
    """Rows of one export, exact repeats once."""
    if isinstance(when, dt.datetime):
        when = F.lit(when).cast("timestamp_ntz")
    return dashboards.where(F.col("exported_at") == when).dropDuplicates(["exported_at", "id"])


def check_exports(dashboards: DataFrame) -> None:
    """Raise ValueError if an export holds two different rows with one id."""
    rows = dashboards.dropDuplicates().groupBy("exported_at", "id").count()
    clash = rows.where("count > 1").first()
    if clash:
        raise ValueError(f"the export of {clash.exported_at} holds {clash['count']} different rows for dashboard {clash.id}")


def latest_export(dashboards: DataFrame) -> DataFrame:
    """Dashboards of the latest export (greatest exported_at), repeats once."""
    return export_at(dashboards, dashboards.agg(F.max("exported_at")).scalar())


def first_export(dashboards: DataFrame) -> DataFrame:
    """Dashboards of the first export (smallest exported_at), repeats once."""
    return export_at(dashboards, dashboards.agg(F.min("exported_at")).scalar())


def explode_elements(dashboards: DataFrame) -> DataFrame:
    """One row per element of each dashboard: dashboard_id, dashboard_title,
    element_id, element_title and the element struct ``e``."""
    return dashboards.select(
        F.col("id").alias("dashboard_id"),
        F.col("title").alias("dashboard_title"),
        F.explode("dashboard_elements").alias("e"),
    ).select("dashboard_id", "dashboard_title", F.col("e.id").alias("element_id"), F.col("e.title").alias("element_title"), "e")


def element_sources(elements: DataFrame) -> DataFrame:
    """Add ``models`` and ``views``: from the look's query, else the element's
    query, else every filterable, else empty. The struct is tested for NULL,
    not its fields, so a NULL model in a present look gives [NULL]."""
    e = F.col("e")
    filt = e["result_maker"]["filterables"]

    def pick(leaf: str) -> Column:
        return (
            F.when(e["look"].isNotNull(), F.array(e["look"]["query"][leaf]))
            .when(e["query"].isNotNull(), F.array(e["query"][leaf]))
            .when(e["result_maker"].isNotNull() & filt.isNotNull(), F.transform(filt, lambda x: x[leaf]))
            .otherwise(F.array().cast(T.ArrayType(T.StringType())))
        )

    return elements.withColumn("models", pick("model")).withColumn("views", pick("view"))


def look_up(rows: DataFrame, table: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join of ``rows`` to ``table`` on ``key``. Rows without a key match
    nothing; they are dealt out by the column ``spread``, so that many of them
    do not land in one task."""
    dealt = rows.withColumn("_dealt", F.coalesce(F.col(key), F.xxhash64(spread).cast("string")))
    found = table.withColumnRenamed(key, "_key")
    return dealt.join(found, (F.col("_dealt") == F.col("_key")) & F.col(key).isNotNull(), "left").drop("_dealt", "_key")


def element_sql(elements: DataFrame, queries: DataFrame, model: str = WAREHOUSE_MODEL) -> DataFrame:
    """Add ``query_ref``, ``sql`` and ``sql_error`` for elements whose models
    include ``model``: the element's query_id, else its look's query id; a
    missing or failed query gives 'Error'. Other elements get ''."""
    e = F.col("e")
    uses = F.coalesce(F.array_contains("models", model), F.lit(False))
    ref = F.when(uses, F.coalesce(e["query_id"], F.when(e["look"].isNotNull(), e["look"]["query"]["id"])))
    q = queries.select(
        F.col("query_id").alias("query_ref"), F.col("sql").alias("_sql"), F.col("failed").alias("_failed"), F.lit(True).alias("_found")
    )
    joined = look_up(elements.withColumn("query_ref", ref), q, "query_ref", "element_id")
    bad = F.col("query_ref").isNotNull() & (F.col("_found").isNull() | F.coalesce(F.col("_failed"), F.lit(False)))
    sql = F.when(F.col("query_ref").isNull(), F.lit("")).when(bad, F.lit("Error")).otherwise(F.coalesce("_sql", F.lit("")))
    return joined.withColumn("sql", sql).withColumn("sql_error", bad).drop("_sql", "_failed", "_found")


def registered_names(marts: DataFrame) -> DataFrame:
    """Non-NULL mart names with their registry position (repeats kept)."""
    return marts.dropDuplicates(["position"]).where(F.col("mart_name").isNotNull()).select("position", "mart_name")


def _ordered_names(matches: DataFrame, key: str) -> DataFrame:
    """Collapse (key, position, mart_name) matches into a position-ordered array."""
    agg = matches.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("position", "mart_name"))).alias("_m"))
    return agg.select(key, F.transform("_m", lambda s: s["mart_name"]).alias("marts"))


def _with_all_queries(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """query_id and marts of every query, [] for those without a match."""
    return queries.select("query_id").join(_ordered_names(matches, "query_id"), "query_id", "left").select(
        "query_id", F.coalesce("marts", F.array().cast(T.ArrayType(T.StringType()))).alias("marts")
    )


def _tokens(queries: DataFrame) -> DataFrame:
    """query_id and the distinct identifier tokens of its upper-cased SQL."""
    return queries.select("query_id", F.array_distinct(F.regexp_extract_all(F.upper("sql"), F.lit(TOKEN_PATTERN), 0)).alias("tokens"))


def _tokens_holding(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """token, position and mart_name where the token contains the name's ``part``.

    The text following each character is joined to the parts on their first
    characters; only parts found that way are searched for in the whole token.
    """
    longest = KEY_LENGTHS[-1]
    windows = F.regexp_extract_all("token", F.lit(f"(?=(.{{1,{longest}}}))"), 1)
    starts = tokens.select("token", F.explode(F.when(F.col("token") == "", F.array(F.lit(""))).otherwise(windows)).alias("start"))
    keys = starts.select("token", F.explode(F.array_distinct(F.array(*[F.substring("start", 1, n) for n in KEY_LENGTHS]))).alias("key"))
    fitting = F.greatest(*[F.when(F.length("part") >= n, F.lit(n)) for n in KEY_LENGTHS], F.lit(0))
    keyed = names.withColumn("key", F.col("part").substr(F.lit(1), fitting))
    return keys.distinct().join(keyed, "key").where(F.contains("token", "part")).select("token", "position", "mart_name").distinct()


def substring_lineage(queries: DataFrame, names: DataFrame) -> DataFrame:
    """query_id -> marts whose name occurs in the upper-cased SQL, in registry
    order. Each distinct query is matched once, not once per element.

    Wherever a name occurs, its longest identifier part lies within one token of
    the text. So only the distinct tokens of all queries are searched for parts,
    and only texts with such a token for whole names. Names without such a part
    are searched for in every text, by way of an empty token.
    """
    parts = F.transform(F.regexp_extract_all("mart_name", F.lit(TOKEN_PATTERN), 0), lambda x: F.struct(F.length(x).alias("n"), x.alias("part")))
    named = names.withColumn("part", F.coalesce(F.array_max(parts)["part"], F.lit("")))
    tokens = _tokens(queries).select("query_id", F.explode(F.array_append("tokens", F.lit(""))).alias("token"))
    candidates = tokens.join(_tokens_holding(tokens.select("token").distinct(), named), "token").select("query_id", "position", "mart_name").distinct()
    matches = candidates.join(queries.select("query_id", F.upper("sql").alias("text")), "query_id").where(F.contains("text", "mart_name"))
    return _with_all_queries(queries, matches.select("query_id", "position", "mart_name"))


def token_lineage(queries: DataFrame, names: DataFrame) -> DataFrame:
    """query_id -> marts equal to a whole identifier token of the upper-cased
    SQL, in registry order: an equi-join of distinct tokens to the names."""
    tokens = _tokens(queries).select("query_id", F.explode("tokens").alias("mart_name"))
    return _with_all_queries(queries, tokens.join(names, "mart_name"))


def query_marts(queries: DataFrame, marts: DataFrame, match: str = "substring") -> DataFrame:
    """query_id -> registered marts matched in the SQL of every query that did not fail."""
    texts = queries.where(~F.col("failed") & F.col("sql").isNotNull()).select("query_id", "sql")
    return (substring_lineage if match == "substring" else token_lineage)(texts, registered_names(marts))


def mart_lineage(
    elements_sql: DataFrame, queries: DataFrame, marts: DataFrame, match: str = "substring", known: DataFrame | None = None
) -> DataFrame:
    """Add ``marts`` to element rows carrying ``query_ref``, ``sql`` and
    ``sql_error``: [] on a SQL error, else the registered names matched in the
    SQL (``match`` = 'substring' or 'token'). ``known`` is a stored result of
    ``query_marts``, for callers that look up several sets of elements."""
    names = registered_names(marts)
    by_query = known if known is not None else query_marts(queries, marts, match)
    by_query = by_query.withColumnRenamed("query_id", "query_ref").withColumnRenamed("marts", "_marts")
    empty = F.array().cast(T.ArrayType(T.StringType()))
    # Elements without warehouse SQL hold '', in which only an empty name occurs.
    no_sql = names.where(F.col("mart_name") == "").agg(F.collect_list("mart_name")).scalar() if match == "substring" else empty
    marts_col = (
        F.when(F.col("sql_error"), empty)
        .when(F.col("query_ref").isNull(), no_sql)
        .otherwise(F.coalesce("_marts", empty))
    )
    return look_up(elements_sql, by_query, "query_ref", "element_id").withColumn("marts", marts_col).drop("_marts")


def creator_emails(dashboards: DataFrame, users: DataFrame, employees: DataFrame, fallback: str = FALLBACK_EMAIL) -> DataFrame:
    """dashboard_id and creator: [] for a NULL or unknown owner; [fallback]
    when no active employee has the owner's display name; else the e-mail of
    the matching active employee with the smallest id (NULL kept)."""
    active = employees.where(F.col("active") == F.lit(True)).groupBy("name").agg(
        F.min_by("email", "employee_id").alias("_email")
    ).withColumn("_match", F.lit(True))
    u = users.select(F.col("id").alias("user_id"), F.col("display_name").alias("name"), F.lit(True).alias("_user"))
    d = dashboards.select(F.col("id").alias("dashboard_id"), "user_id", *[c for c in ("title",) if c in dashboards.columns])
    joined = look_up(look_up(d, u, "user_id", "dashboard_id"), active, "name", "dashboard_id")
    creator = (
        F.when(F.col("_user").isNull(), F.array().cast(T.ArrayType(T.StringType())))
        .when(F.col("_match").isNull(), F.array(F.lit(fallback)))
        .otherwise(F.array(F.col("_email")))
    )
    return joined.select("dashboard_id", *[c for c in ("title",) if c in d.columns], creator.alias("creator"))


def merge_snapshot(
    target: DataFrame, snapshot: DataFrame, keys: list[str], now: dt.datetime, restamp: bool = True
) -> DataFrame:
    """Next state of a soft-deleted dimension after one snapshot.

    Snapshot rows take all their values (NULLs included) with updated_at = now
    and replaced_at = NULL, inserted when new; target rows absent from the
    snapshot get replaced_at = now and keep their values (with ``restamp``
    False an existing replaced_at is kept). One full outer join does both the
    upsert and the retirement. NULL keys never match.
    """
    values = [c for c in snapshot.columns if c not in keys]
    t = target.select(
        *keys, *[F.col(c).alias("_t_" + c) for c in values], F.col("updated_at").alias("_t_up"),
        F.col("replaced_at").alias("_t_rep"), F.lit(True).alias("_in_t"),
    )
    s = snapshot.select(*keys, *[F.col(c).alias("_s_" + c) for c in values], F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full_outer")
    in_s = F.col("_in_s").isNotNull()
    now_lit = F.lit(now).cast("timestamp_ntz")
    replaced = F.when(in_s, F.lit(None).cast("timestamp_ntz"))
    replaced = replaced.otherwise(now_lit if restamp else F.coalesce(F.col("_t_rep"), now_lit))
    return j.select(
        *keys,
        *[F.when(in_s, F.col("_s_" + c)).otherwise(F.col("_t_" + c)).alias(c) for c in values],
        F.when(in_s, now_lit).otherwise(F.col("_t_up")).alias("updated_at"),
        replaced.alias("replaced_at"),
    )


def purge_retired(alerts: DataFrame, table: DataFrame, alert_key: str, table_key: str) -> DataFrame:
    """Alert rows whose id is no retired row's id; NULL and unknown ids stay."""
    retired = table.where(F.col("replaced_at").isNotNull()).select(F.col(table_key).alias(alert_key)).dropDuplicates()
    return alerts.join(retired, alert_key, "left_anti")


def skip_staged(elements: DataFrame, staged: DataFrame, keys: list[str]) -> DataFrame:
    """Elements not yet in the stage, so that a retry resumes where it stopped."""
    return elements.join(staged.select(*keys).dropDuplicates(), keys, "left_anti")


def upsert_snapshot(target: DataFrame, snapshot: DataFrame, keys: list[str], now: dt.datetime) -> DataFrame:
    """Snapshot rows take all their values with updated_at = now and
    replaced_at = NULL (inserted when new); other target rows are unchanged."""
    seen = snapshot.select(*keys).dropDuplicates()
    untouched = target.join(seen, keys, "left_anti")
    now_lit = F.lit(now).cast("timestamp_ntz")
    fresh = snapshot.select(
        *snapshot.columns, now_lit.alias("updated_at"), F.lit(None).cast("timestamp_ntz").alias("replaced_at")
    )
    return untouched.unionByName(fresh.select(*target.columns))


def tombstone_missing(target: DataFrame, snapshot: DataFrame, keys: list[str], now: dt.datetime, restamp: bool = True) -> DataFrame:
    """Set replaced_at = now on target rows absent from the snapshot (also on
    rows already retired unless ``restamp`` is False); updated_at is kept."""
    seen = snapshot.select(*keys).dropDuplicates().withColumn("_seen", F.lit(True))
    j = target.join(seen, keys, "left")
    now_lit = F.lit(now).cast("timestamp_ntz")
    absent = F.col("_seen").isNull()
    new = F.when(absent, now_lit if restamp else F.coalesce(F.col("replaced_at"), now_lit)).otherwise(F.col("replaced_at"))
    return j.withColumn("replaced_at", new).select(*target.columns)


def dashboards_in_folders(dashboards: DataFrame, subtree: DataFrame) -> DataFrame:
    """Id and title of every dashboard whose folder is in the subtree."""
    return dashboards.join(subtree.select("folder_id"), "folder_id", "left_semi").select(
        F.col("id").alias("dashboard_id"), "title"
    )


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key values (e.g. element ids already staged)."""
    return df.select(*keys).distinct()
