"""How far a fault spreads over things that are built from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martops.session import new_run_dir


def spread(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Every node that an origin reaches, with the fewest steps to it: origin, node, distance.

    ``edges`` has source and node (built from the source), ``origins`` has
    node. Each round goes one step from what the last one found and leaves out
    pairs that are known, so circles end. Rounds are written and read back,
    which keeps plans short and lets a run survive lost executors.
    """
    spark, run = edges.sparkSession, new_run_dir(edges.sparkSession, "spread")
    edges.select("source", "node").where("source <> node").distinct().write.parquet(f"{run}/edges")
    edges = spark.read.schema("source string, node string").parquet(f"{run}/edges")
    schema = "origin string, node string, distance int"

    def rounds(*numbers: int) -> DataFrame:
        return spark.read.schema(schema).parquet(*[f"{run}/round-{n}" for n in numbers])

    found, last = origins.select(F.col("node").alias("origin"), "node").distinct(), 0
    found.withColumn("distance", F.lit(0)).write.parquet(f"{run}/round-0")
    while not rounds(last).isEmpty():
        step = rounds(last).select("origin", F.col("node").alias("source")).join(edges, "source").select("origin", "node").distinct()
        new = step.join(rounds(*range(last + 1)), ["origin", "node"], "left_anti")
        last += 1
        new.withColumn("distance", F.lit(last)).write.parquet(f"{run}/round-{last}")
    return rounds(*range(last + 1))
