"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_single_machine_dir: str | None = None


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, stages, evidence tables and streaming state live below it, so
    it must be a folder every executor can reach (HDFS, S3, a shared mount).
    Only a session whose executors are threads of this process (``local[*]``)
    may leave it unset; it then gets a temporary folder.
    """
    global _single_machine_dir
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = _single_machine_dir = _single_machine_dir or tempfile.mkdtemp(prefix="martops-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/checkpoints")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/martops/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the work folder and read it back: later steps reuse
    the rows instead of computing them again, and a lost executor costs only
    the tasks it was running."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
