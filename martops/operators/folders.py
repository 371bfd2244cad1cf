"""BI folder tree operators: root resolution and breadth-first walks.

The tree is an adjacency table (id, name, parent_id). Walks go one level per
Spark job: the frontier is joined to its children, folders already visited are
removed with an anti join (so parent loops end), and each level is
checkpointed to the shared checkpoint folder to keep the lineage short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from martops.session import new_run_dir

PATH_SEPARATOR = " / "


def distinct_folders(folders: DataFrame) -> DataFrame:
    """Folders with exact repeats once (rows equal in id are copies)."""
    return folders.dropDuplicates(["id"])


def resolve_roots(spark: SparkSession, folders: DataFrame, names: list[str]) -> DataFrame:
    """Per given name: 'ok' with the folder id when exactly one folder has that
    name, 'missing' for none, 'ambiguous' for several (folder_id NULL)."""
    wanted = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, _ord int")
    f = distinct_folders(folders).select("id", "name")
    hits = wanted.join(f, "name", "left").groupBy("name", "_ord").agg(
        F.count("id").alias("n"), F.min("id").alias("id")
    )
    status = F.when(F.col("n") == 0, "missing").when(F.col("n") == 1, "ok").otherwise("ambiguous")
    return hits.orderBy("_ord").select(
        "name", status.alias("status"), F.when(F.col("n") == 1, F.col("id")).alias("folder_id")
    )


def walk_down(
    spark: SparkSession, folders: DataFrame, start: DataFrame, with_path: bool = False, hops: int = 8
) -> DataFrame:
    """All folders reachable from ``start`` (folder_id, depth[, path]) by
    following children, each once at its smallest depth. Folders are
    de-duplicated by id, so every folder has one parent."""
    children = distinct_folders(folders).select(
        F.col("id").alias("folder_id"), F.col("parent_id").alias("_parent"), F.col("name").alias("_name")
    )
    return walk_links(spark, children, start, with_path, hops)


def walk_links(
    spark: SparkSession, links: DataFrame, start: DataFrame, with_path: bool = False, hops: int = 8
) -> DataFrame:
    """All nodes (``folder_id``) reachable from ``start`` over ``links`` (from
    ``_parent`` to ``folder_id``), each once at its smallest depth.

    ``start`` nodes share one depth; a node may have several parents. Each round expands the frontier ``hops`` levels deep in one plan (children,
    grandchildren, ...), keeps each folder at its smallest depth, and drops
    folders already visited with an anti join, which also ends parent loops.
    Each round is written as a table in the shared work folder and read back:
    that cuts the lineage (a lost executor recomputes one round only) and
    lets the planner broadcast small rounds instead of shuffling them.
    """
    run = new_run_dir(spark, "folder_walk")
    links.write.parquet(f"{run}/children")
    kids = spark.read.parquet(f"{run}/children")
    cols = ["folder_id", "depth"] + (["path"] if with_path else [])

    def save(df: DataFrame, level: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{run}/{level}")
        return spark.read.parquet(f"{run}/{level}")

    def children(level: DataFrame, hop: int) -> DataFrame:
        step = level.select(
            F.col("folder_id").alias("_parent"),
            (F.col("depth") + 1).alias("depth"),
            *([F.col("path").alias("_ppath")] if with_path else []),
        ).join(kids, "_parent")
        if with_path:
            step = step.withColumn("path", F.concat(F.col("_ppath"), F.lit(PATH_SEPARATOR), F.col("_name")))
        return step.select(*cols, F.lit(hop).alias("_hop"))

    first = start.select(*cols).dropDuplicates(["folder_id"]).withColumn("_hop", F.lit(hops))
    frontier = save(first, 0)
    rounds = 1
    while not frontier.isEmpty():
        reached, level = [], frontier
        for hop in range(1, hops + 1):
            level = children(level, hop)
            reached.append(level)
        found = reduce(DataFrame.unionByName, reached)
        rest = cols[1:] + ["_hop"]
        nearest = found.groupBy("folder_id").agg(F.min(F.struct(*rest)).alias("_m")).select(
            "folder_id", *[F.col("_m")[c].alias(c) for c in rest]
        )
        visited = spark.read.parquet(*[f"{run}/{i}" for i in range(rounds)]).select("folder_id")
        saved = save(nearest.join(visited, "folder_id", "left_anti"), rounds)
        rounds += 1
        # Only folders found at the last hop still have unexplored children.
        frontier = saved.where(F.col("_hop") == hops)
    return spark.read.parquet(*[f"{run}/{i}" for i in range(rounds)]).select(*cols)


def folder_subtree(spark: SparkSession, folders: DataFrame, roots: list[str]) -> DataFrame:
    """Resolved roots (depth 0) and all their descendants; an unresolved root
    is skipped with its subtree."""
    resolved = resolve_roots(spark, folders, roots).where(F.col("status") == "ok")
    start = resolved.select(F.col("folder_id"), F.lit(0).alias("depth"))
    return walk_down(spark, folders, start)


def folder_paths(spark: SparkSession, folders: DataFrame) -> DataFrame:
    """Every folder reached from a top-level folder, with depth and name path."""
    f = distinct_folders(folders)
    top = f.where(F.col("parent_id").isNull()).select(
        F.col("id").alias("folder_id"), F.lit(0).alias("depth"), F.col("name").alias("path")
    )
    return walk_down(spark, folders, top, with_path=True)


def unreachable_folders(spark: SparkSession, folders: DataFrame) -> DataFrame:
    """Folders whose parent chain never reaches a top-level folder: 'orphan'
    when the chain ends at a missing parent, 'loop' when it cycles."""
    f = distinct_folders(folders)
    top = f.where(F.col("parent_id").isNull()).select(F.col("id").alias("folder_id"), F.lit(0).alias("depth"))
    reached = walk_down(spark, folders, top).select("folder_id")
    ids = f.select(F.col("id").alias("parent_id"))
    orphan_heads = f.where(F.col("parent_id").isNotNull()).join(ids, "parent_id", "left_anti")
    orphans = walk_down(
        spark, folders, orphan_heads.select(F.col("id").alias("folder_id"), F.lit(0).alias("depth"))
    ).select("folder_id", F.lit(True).alias("_orphan"))
    cut = f.select(F.col("id").alias("folder_id")).join(reached, "folder_id", "left_anti")
    return cut.join(orphans, "folder_id", "left").select(
        "folder_id", F.when(F.col("_orphan"), F.lit("orphan")).otherwise(F.lit("loop")).alias("reason")
    )


