"""Mix sources to target weights with hash thresholds.

Every row has a fixed hash position. A source's mix takes the rows below a
threshold, so no sort is needed: sums of size by source and hash bucket show in
which bucket the budget runs out, and only that bucket is looked at more
closely. Thresholds nest, so a larger budget keeps every row of a smaller one.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martops.session import read_table, stored

#: Hash bits that each histogram level splits by, and the number of levels.
LEVEL_BITS = 10
LEVELS = 4
#: Shares of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of runs without blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the weights in turn over the sources in code-point order, null last.

    ``sources`` has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int") + 1))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): ``share`` of all
    sizes dealt by weight, stopping at ``most`` times a source's size, with the
    excess dealt again until no target is above.

    The level at which the dealing ends is the highest that any source sees when
    sources fill up in order of their room per weight.
    """
    room = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    filled = F.sum(room).over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - room
    waiting = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everyone) * F.lit(float(share))
    levels = sources.withColumn("level", (budget - filled) / waiting)
    return levels.withColumn("target", F.least(room, F.max("level").over(everyone) * F.col("weight"))).drop("level")


def position(doc_id: Column, seed: int) -> Column:
    """A row's fixed hash position, 0 up to 2 ** (LEVEL_BITS * LEVELS)."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 64 - LEVEL_BITS * LEVELS)


def budget_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's budget runs out among ``rows`` (source, size, position).

    ``targets`` has one row per source (source, source_size, target). Whole
    multiples of a source are taken with every row; the rest comes from the rows
    below the source's threshold, set to where the sum comes nearest to the
    target. Rows with equal positions are taken together.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    state = targets.select("source", "source_size", "target", whole.alias("whole"), rest.alias("needed"), F.lit(0).cast("long").alias("threshold"), F.lit(0).cast("long").alias("edge"))
    for level in reversed(range(LEVELS)):
        width = 1 << (LEVEL_BITS * level)
        start = state.select(F.col("source").alias("s"), "needed", "threshold")
        inside = F.col("position").between(F.col("threshold"), F.col("threshold") + (width << LEVEL_BITS) - 1)
        sums = (
            rows.join(start, F.col("source").eqNullSafe(F.col("s")) & inside)
            .groupBy("s", "needed", F.shiftright(F.col("position") - F.col("threshold"), LEVEL_BITS * level).alias("bucket"))
            .agg(F.sum("size").alias("edge"))
            .withColumn("before", F.sum("edge").over(Window.partitionBy("s").orderBy("bucket")) - F.col("edge"))
        )
        # The bucket in which the budget runs out; the next level looks inside it.
        boundary = sums.where(F.col("before") + F.col("edge") > F.col("needed")).groupBy("s").agg(F.min(F.struct("bucket", "before", "edge")).alias("at"))
        state = stored(
            state.join(boundary, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "whole",
                (F.col("needed") - F.coalesce("at.before", F.lit(0))).alias("needed"),
                (F.col("threshold") + F.coalesce("at.bucket", F.lit(0)) * width).alias("threshold"),
                F.coalesce("at.edge", F.lit(0)).alias("edge"),
            ),
            "mix-thresholds",
        )
    # What lies at the threshold itself is taken when that brings the sum nearer.
    upto = F.col("threshold") + F.when(F.col("edge") <= 2 * F.col("needed"), 1).otherwise(0)
    return state.select("source", "source_size", "target", "whole", upto.alias("upto"))


def copies_taken(rows: DataFrame, thresholds: DataFrame, place: Column) -> DataFrame:
    """Pack ``rows`` into a struct ``row``, with source_size, target and ``copies`` beside it.

    A source of size 0 gives no copies.
    """
    packed = rows.select(F.struct("*").alias("row"), place.alias("place"))
    joined = packed.join(thresholds, F.col("row.source").eqNullSafe(F.col("source")))
    copies = F.when(F.col("source_size") > 0, F.col("whole") + (F.col("place") < F.col("upto")).cast("int")).otherwise(0)
    return joined.select("row", "source_size", "target", copies.cast("int").alias("copies"))


def mix_thresholds(documents: DataFrame, share: float, most: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents (doc_id, source, size, position), and the thresholds of their sources."""
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), position(F.col("doc_id"), seed).alias("position"))
    rows = stored(rows, "mix-sizes")
    sources = cycled_weights(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    return rows, budget_thresholds(rows, stored(source_targets(sources, share, most), "mix-targets"))


def mix_sizes(documents: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 5) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken for every document.

    Null and empty texts have size 0 and take nothing; a null source is a source
    of its own. Rows with one doc_id share their position, so reruns and
    repeated rows agree.
    """
    rows, thresholds = mix_thresholds(documents, share, most, seed)
    mixed = copies_taken(rows, thresholds, F.col("position"))
    return mixed.select("row.doc_id", "row.source", "row.size", "source_size", "target", "copies", (F.col("row.size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 5) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as its source's target asks for.

    Texts meet only the short table of thresholds and are not shuffled.
    """
    _, thresholds = mix_thresholds(documents, share, most, seed)
    mixed = copies_taken(documents, thresholds, position(F.col("doc_id"), seed))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    mixed = mix_sizes(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
