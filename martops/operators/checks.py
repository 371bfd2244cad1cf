"""Data-quality check operators: duplicate keys, completeness, live duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scope_rows(df: DataFrame, predicate: str | None) -> DataFrame:
    """Keep the rows satisfying a registry SQL predicate (NULL keeps all).
    A NULL predicate result drops the row, as in SQL WHERE."""
    return df if predicate is None else df.where(F.expr(predicate))


def duplicate_keys(mart: DataFrame, keys: list[str], predicate: str | None = None) -> DataFrame:
    """One row per key occurring more than once in scope; key columns only.

    NULL keys group together. The count is combined map-side first, so a hot
    key costs one partial count per partition, never a gathered group.
    """
    scoped = scope_rows(mart, predicate)
    return scoped.groupBy(*keys).count().where("count > 1").select(*keys)


def closed_period(df: DataFrame, date_col: str, as_of: dt.date) -> DataFrame:
    """Rows dated strictly before ``as_of``; NULL dates drop out."""
    return df.where(F.col(date_col) < F.lit(as_of))


def missing_rows(source: DataFrame, mart: DataFrame, keys: list[str], date_col: str, as_of: dt.date) -> DataFrame:
    """Keys of closed-period source rows with no mart row equal on all keys.

    One direction only; source repeats are kept and a source key holding NULL
    is always reported (plain equality never matches NULL).
    """
    mart_keys = mart.select(*keys).dropDuplicates()
    return closed_period(source, date_col, as_of).join(mart_keys, on=keys, how="left_anti").select(*keys)


def live_rows(df: DataFrame, deleted_col: str = "deleted_at") -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col(deleted_col).isNull())


def live_duplicates(df: DataFrame, key: str, deleted_col: str, counted_col: str) -> DataFrame:
    """Non-NULL keys with more than one live row, with the number of live rows
    and how many of them carry a non-NULL ``counted_col`` (reported only)."""
    live = live_rows(df, deleted_col).where(F.col(key).isNotNull())
    agg = live.groupBy(key).agg(F.count(F.lit(1)).alias("live_rows"), F.count(counted_col).alias("counted"))
    return agg.where("live_rows > 1")


def check_verdict(violations: DataFrame) -> bool:
    """A check passes when it has no violation rows (plans a limit, not a count)."""
    return violations.isEmpty()
