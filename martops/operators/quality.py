"""Mart quality suite: check specifications from the registry, duplicate and
completeness checks with evidence tables, verdicts, alerts and SQL assertions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martops.operators.checks import duplicate_keys, missing_rows
from martops.sources.tables import write_evidence

QUALITY_CHANNEL = "#dq-alerts"
EVIDENCE_SUFFIX = {"duplicates": "_duplicates", "missing": "_unsuff_err"}
ERROR_TYPE = {"duplicates": "Duplicates", "missing": "Unsufficient data"}

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("mart_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("violations", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def check_specs(registry: DataFrame) -> DataFrame:
    """One spec per registry row: keys split at '|', the row predicate, whether
    a source query exists, and the first problem that prevents a check."""
    reg = registry.dropDuplicates(["position"])
    keys = F.when(F.col("ids").isNotNull(), F.split(F.col("ids"), r"\|", -1))
    same_name = F.count(F.lit(1)).over(Window.partitionBy("mart_name"))
    problem = (
        F.when(F.col("mart_name").isNull(), F.lit("no_name"))
        .when(same_name > 1, F.lit("repeated_name"))
        .when(F.col("ids").isNull(), F.lit("no_keys"))
        .when(F.exists(keys, lambda k: k.rlike(r"^\s*$")), F.lit("empty_key"))
    )
    return reg.select(
        F.col("position").cast("int").alias("position"),
        "mart_name",
        keys.alias("keys"),
        F.col("exceptions").alias("predicate"),
        F.col("check_sql").isNotNull().alias("has_source"),
        problem.alias("problem"),
    )


@dataclass(frozen=True)
class Source:
    """Completeness source of a mart: rows with the key columns and a date."""

    rows: DataFrame
    date_col: str = "report_date"


@dataclass(frozen=True)
class Verdict:
    position: int
    mart_name: str | None
    check: str
    passed: bool | None
    violations: int | None
    error: str | None


def _evidence_path(root: str, position: int, mart: str, check: str) -> str:
    return f"{root}/{position}/{mart}{EVIDENCE_SUFFIX[check]}"


def _run_check(spec, check: str, marts: Mapping[str, Callable[[], DataFrame]], sources, as_of, root) -> Verdict:
    def fail(msg: str) -> Verdict:
        return Verdict(spec.position, spec.mart_name, check, None, None, msg)

    if spec.problem is not None:
        return fail(f"unusable spec: {spec.problem}")
    loader = marts.get(spec.mart_name)
    if loader is None:
        return fail(f"no such table: {spec.mart_name}")
    try:
        mart = loader()
        if check == "duplicates":
            violations = duplicate_keys(mart, list(spec.keys), spec.predicate)
        else:
            source = sources.get(spec.mart_name)
            if source is None:
                return fail(f"no source for {spec.mart_name}")
            violations = missing_rows(source.rows, mart, list(spec.keys), source.date_col, as_of)
        n = write_evidence(violations, _evidence_path(root, spec.position, spec.mart_name, check))
        return Verdict(spec.position, spec.mart_name, check, n == 0, n, None)
    except Exception as exc:  # one broken check must not stop the others
        return fail(f"{type(exc).__name__}: {exc}")


def quality_suite(
    spark: SparkSession,
    registry: DataFrame,
    marts: Mapping[str, Callable[[], DataFrame]],
    sources: Mapping[str, Source],
    as_of: dt.date,
    evidence_root: str,
    max_parallel: int = 4,
) -> DataFrame:
    """Run the duplicate and completeness check of every registry row.

    Only the specs reach the driver. Each
    check is an independent Spark plan; up to ``max_parallel`` run at once.
    Returns one verdict row per check: passed/violations, or an error text.
    """
    jobs = [(s, c) for s in check_specs(registry).orderBy("position").toLocalIterator() for c in ("duplicates", "missing")]
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        verdicts = list(pool.map(lambda j: _run_check(j[0], j[1], marts, sources, as_of, evidence_root), jobs))
    rows = [(v.position, v.mart_name, v.check, v.passed, v.violations, v.error) for v in verdicts]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def evidence_rows(spark: SparkSession, registry: DataFrame, results: DataFrame, root: str) -> DataFrame:
    """The evidence of every failed check of one suite run: position, mart_name,
    check, evidence (the table's name) and key_values as text, in registry order."""
    keys = check_specs(registry).select("position", "keys")
    found = spark.createDataFrame([], "position int, mart_name string, check string, evidence string, key_values array<string>")
    for r in results.where(F.col("passed") == F.lit(False)).join(keys, "position").toLocalIterator():
        rows = spark.read.parquet(_evidence_path(root, r.position, r.mart_name, r.check))
        found = found.unionByName(rows.select(
            F.lit(r.position).alias("position"), F.lit(r.mart_name).alias("mart_name"), F.lit(r.check).alias("check"),
            F.lit(evidence_name(r.mart_name, r.check)).alias("evidence"), F.array(*[F.col(k).cast("string") for k in r["keys"]]).alias("key_values"),
        ))
    return found


def evidence_name(mart: str, check: str) -> str:
    """How messages name a check's evidence table."""
    return f"TEMP.{mart}{EVIDENCE_SUFFIX[check]}"


def quality_alerts(results: DataFrame, mention: str) -> DataFrame:
    """One message per failed check naming the mart, its evidence table and the mention."""
    failed = results.where(F.col("passed") == F.lit(False))
    suffix = F.when(F.col("check") == "duplicates", F.lit("_duplicates")).otherwise(F.lit("_unsuff_err"))
    evidence = F.concat(F.lit("TEMP."), F.col("mart_name"), suffix)
    finding = F.when(F.col("check") == "duplicates", F.lit("duplicate keys")).otherwise(F.lit("missing data"))
    text = F.format_string(
        "%s: %s found in mart %s (%d rows); evidence in %s",
        F.lit(mention), finding, F.col("mart_name"), F.col("violations"), evidence,
    )
    return failed.select(
        "position", "mart_name", "check", evidence.alias("evidence"), F.lit(mention).alias("mention"), text.alias("text")
    )


def quality_outbox(messages: DataFrame) -> DataFrame:
    """Alert messages as outbox rows (kind, ref, channel, text)."""
    return messages.select(
        F.lit("quality").alias("kind"), F.concat_ws(":", F.col("position").cast("string"), F.col("check")).alias("ref"),
        F.lit(QUALITY_CHANNEL).alias("channel"), "text",
    )


def _truthy(value) -> bool:
    return bool(value)


def run_assertions(spark: SparkSession, named_sql: Mapping[str, str]) -> DataFrame:
    """Run each SQL assertion independently. One passes when it returns a first
    row whose every value is truthy; NULL, 0, false, empty text, no row and an
    error all fail. Only that first row of each query reaches the driver."""
    rows = []
    for name, sql in named_sql.items():
        try:
            first = spark.sql(sql).limit(1).collect()
            passed = bool(first) and all(_truthy(v) for v in first[0])
        except Exception:
            passed = False
        rows.append((name, passed))
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("passed", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def bundled_assertions() -> dict[str, str]:
    """The assertion queries shipped with the library, by file stem."""
    folder = Path(__file__).resolve().parent.parent / "sql" / "assertions"
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
