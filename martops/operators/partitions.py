"""Replace whole partitions of a table so that a stop at any point can be made good.

Spark deletes a partition's folder before it moves the new one in. A run that stops
in between leaves the table without that partition, so nothing may be computed from
the table then. New partitions are therefore written to a stage first and marked
ready; only then does the table change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _is_ready(spark: SparkSession, marker: str) -> bool:
    """Whether the marker, a table of one row, was written to its end."""
    try:
        return not spark.read.schema("id long").parquet(marker).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def replace_partitions(
    spark: SparkSession, table: str, stage: str, schema: StructType | str, partition: str, build: Callable[[], DataFrame]
) -> None:
    """Replace the partitions of ``table`` that ``build()`` has rows for.

    ``stage`` belongs to this replacement alone. After a stop, call again with
    the same stage before anything else reads or changes the table: a stage that
    is ready is copied again, without ``build``, which would read a damaged
    table; without a ready stage the table is untouched and ``build`` runs anew.
    """
    if not _is_ready(spark, f"{stage}/ready"):
        build().write.mode("overwrite").partitionBy(partition).parquet(f"{stage}/partitions")
        spark.range(1).write.mode("overwrite").parquet(f"{stage}/ready")
    staged = spark.read.schema(schema).parquet(f"{stage}/partitions")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table)
