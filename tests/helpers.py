"""Result comparison helpers: normalize Spark and DuckDB rows to plain values."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

PROJECT_TABLES = (
    "mail_events", "event_pages", "data_marts", "bi_folders", "bi_dashboards", "bi_users",
    "employees", "bi_queries", "dags", "dag_runs", "task_instances", "web_pages",
)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
