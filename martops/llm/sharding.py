"""Shards that each hold the same mixture of sources: proportional stratified interleaving.

Rows are shuffled by a seeded hash within their source and placed at their
fractional rank, so every stretch of the common order has each source in
proportion. Cutting that order into equal stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martops.session import read_table, stored

#: Bits of monotonically_increasing_id that count rows within a partition.
_ROW_BITS = 33


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the 0-based position of each row in the order of ``order`` columns.

    Rows are range-partitioned, sorted and numbered in their partitions; only
    the row count of each partition is summed up in one task. ``order`` should
    tell rows apart, so that no partition gets an outsized share of equal rows.
    """
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("place", _ROW_BITS)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = kept.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND((1 << _ROW_BITS) - 1)
    return kept.join(starts, part == F.col("part")).withColumn("place", F.col("start") + within).drop("part", "start")


def interleave(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows`` (doc_id, source, shuffle long).

    ``shuffle`` orders the rows of a source. Shard sizes differ by one row at
    most, and so does each source's share in them, up to rounding. A null source
    is a source of its own. Slots count from 0 in every shard.
    """
    ranked = numbered(rows, "source", "shuffle", "doc_id")
    sources = ranked.groupBy(F.col("source").alias("s")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    share = (F.col("place") - F.col("first") + 0.5) / F.col("n")
    spread = ranked.join(sources, F.col("source").eqNullSafe(F.col("s"))).withColumn("share", share)
    mixed = numbered(spread.drop("s", "first", "n", "place"), "share", "source", "doc_id")
    total = max(1, rows.count())
    # Shard s starts at place floor(s * total / shards); integer division keeps that exact.
    shard = F.expr(f"(place * {shards} + {shards - 1}) div {total}")
    first = F.expr(f"(shard * {total}L) div {shards}")
    return mixed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("place") - first).drop("share", "place")


def shard_documents(documents: DataFrame, shards: int = 8, seed: int = 13) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every document.

    The shuffle key is a hash of the text: copies stand side by side in the
    order and mostly share a shard, while a group larger than a shard still
    spreads over several. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.lit(seed)).alias("shuffle"),
    )
    return interleave(stored(rows, "shard-rows"), shards).drop("source", "shuffle")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; all shards have equal row counts."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
