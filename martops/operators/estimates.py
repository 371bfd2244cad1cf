"""Estimates from samples that agree between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct ids of a group that a sample aims at: a standard error of 0.3% of the group's ids at most.
SAMPLE = 1 << 17


def missing_share(source: DataFrame, target: DataFrame, group: str, key: str, sample: int = SAMPLE) -> DataFrame:
    """Per group of ``source`` about how many distinct keys it has, and how many of them ``target`` lacks.

    A key's hash decides whether it is in the sample, so repeats change
    nothing, and only sampled keys are looked up in ``target``. Every group has
    its own rate: about ``sample`` keys, or all of them, and then the numbers
    are exact. NULL groups drop out; NULL keys do not count.
    """
    source = source.where(F.col(group).isNotNull()).select(group, key)
    rates = source.groupBy(group).agg(F.approx_count_distinct(key).alias("_n"))
    rates = rates.select(group, F.least(F.lit(1.0), F.lit(float(sample)) / F.greatest("_n", F.lit(1))).alias("_rate"))
    place = F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(1 << 53))
    sampled = source.join(rates, group).where(place < F.col("_rate")).distinct()
    known = target.select(key).distinct().withColumn("_known", F.lit(True))
    return sampled.join(known, key, "left").groupBy(group, "_rate").agg(
        (F.count(key) / F.col("_rate")).alias("fetched"),
        (F.count_if(F.col("_known").isNull() & F.col(key).isNotNull()) / F.col("_rate")).alias("missing"),
    ).drop("_rate")
