"""Table sources and sinks: scans, catalog exports, crawled pages, stages,
evidence tables and the alert outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martops.functions.pages import allowed_host


def scan_table(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read a warehouse table: a catalog table name, a SQL query (text starting
    with SELECT or WITH) or a path in ``fmt``. Filters and projections applied
    later reach the scan through Catalyst."""
    text = source.strip()
    head = text.split(None, 1)[0].upper() if text else ""
    if head in ("SELECT", "WITH"):
        return spark.sql(text)
    if "/" not in text and spark.catalog.tableExists(text):
        return spark.table(text)
    return spark.read.format(fmt).load(text)


BI_QUERY = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "model", "view")])
BI_ELEMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("query_id", T.StringType()),
        T.StructField(
            "look",
            T.StructType([T.StructField("id", T.StringType()), T.StructField("title", T.StringType()), T.StructField("query", BI_QUERY)]),
        ),
        T.StructField("query", BI_QUERY),
        T.StructField(
            "result_maker",
            T.StructType([T.StructField("filterables", T.ArrayType(T.StructType([
                T.StructField("model", T.StringType()), T.StructField("view", T.StringType())])))]),
        ),
    ]
)
BI_CATALOG_SCHEMAS = {
    "bi_folders": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.StringType()), T.StructField("is_personal", T.BooleanType()),
    ]),
    "bi_dashboards": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("user_id", T.StringType()), T.StructField("folder_id", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("dashboard_elements", T.ArrayType(BI_ELEMENT)),
    ]),
    "bi_users": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("display_name", T.StringType()),
        T.StructField("email", T.StringType()), T.StructField("is_disabled", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "bi_queries": T.StructType([
        T.StructField("query_id", T.StringType()), T.StructField("model", T.StringType()),
        T.StructField("view", T.StringType()), T.StructField("sql", T.StringType()),
        T.StructField("failed", T.BooleanType()), T.StructField("rendered_at", T.TimestampNTZType()),
    ]),
}


def read_bi_catalog(spark: SparkSession, path: str, fmt: str = "json") -> dict[str, DataFrame]:
    """Load the BI catalog export (folders, dashboards with elements, users,
    rendered queries) from ``<path>/<table>`` with fixed schemas, never
    inferring one from JSON."""
    reader = spark.read.format(fmt)
    return {name: reader.schema(schema).load(f"{path.rstrip('/')}/{name}") for name, schema in BI_CATALOG_SCHEMAS.items()}


def read_pages(pages: DataFrame, allowed_domains: list[str]) -> DataFrame:
    """Successful fetches of the allowed domains and their subdomains, one row
    per URL (its latest fetch)."""
    allowed = F.lit(False)
    for d in allowed_domains:
        allowed = allowed | F.coalesce(allowed_host(F.col("url"), d), F.lit(False))
    ok = pages.where((F.col("status") == 200) & allowed)
    latest = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_l"))
    return ok.join(
        latest.select("url", F.col("_l.fetch_id").alias("fetch_id")), ["url", "fetch_id"], "left_semi"
    ).dropDuplicates(["url"])


def stage_batch(df: DataFrame, path: str, like: DataFrame, mode: str = "overwrite") -> None:
    """Write a batch in the target's column layout ('overwrite' replaces the
    stage, 'append' adds to it)."""
    df.to(like.schema).write.mode(mode).parquet(path)


def clear_stage(spark: SparkSession, path: str, like: DataFrame) -> None:
    """Empty a stage after its merge, keeping its column layout."""
    spark.createDataFrame([], like.schema).write.mode("overwrite").parquet(path)


def write_evidence(violations: DataFrame, path: str) -> int:
    """Write a check's violating keys to a new folder and count what was written,
    so that the mart is read once and a lost executor costs no more than its tasks."""
    violations.write.parquet(path)
    return violations.sparkSession.read.schema(violations.schema).parquet(path).count()


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Append alert messages (kind, ref, channel, text) to the outbox table;
    delivery is left to the outbox reader."""
    alerts.select("kind", "ref", "channel", "text").write.mode("append").parquet(path)
