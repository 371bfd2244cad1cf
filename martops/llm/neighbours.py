"""Approximate nearest neighbours with a hash-prefix forest.

Every tree turns a vector into a long hash string: random rotations, of which
each names the axis that the vector lies closest to, then its place along one
more random direction. Strings are kept as one sorted array per tree, where the
rows around a query share its longest prefixes. A query descends to its place in
every tree and climbs in all trees at once, towards ever shorter prefixes, until
it has seen enough rows; true distances rank what it saw.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martops.session import read_table, stored

#: Trees, rotations per hash string, and places per query and tree: the closest
#: axes of the first rotation, best first.
TREES = 24
ROTATIONS = 4
PLACES = 2
#: A query climbs until the prefixes of all its places hold so many rows together.
ENOUGH = 24_576
NEAREST = 10


def usable(vector: Column) -> Column:
    """Vectors that take part: finite, without nulls and not zero."""
    number = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), np.float32)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _symbol_bits(size: int) -> int:
    return int(np.ceil(np.log2(2 * size + 1)))


def _rotations(size: int) -> int:
    return min(ROTATIONS, 56 // _symbol_bits(size))


def hash_strings(vectors: np.ndarray, tree: int, places: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hash strings of one tree: symbols as integers with the tree's number in front, and the place along a direction.

    With several ``places``, further columns hold the symbols that start with
    the next closest axes instead.
    """
    size = vectors.shape[1]
    random = np.random.default_rng(1000 + tree)
    rows = np.arange(len(vectors))
    codes = np.full((len(vectors), places), tree, np.int64)
    for k in range(_rotations(size)):
        turned = vectors @ np.linalg.qr(random.normal(size=(size, size)))[0]
        closeness = np.abs(turned)
        axes = np.argsort(-closeness, axis=1)[:, :places] if k == 0 and places > 1 else closeness.argmax(axis=1)[:, None]
        symbol = 2 * axes + (turned[rows[:, None], axes] > 0)
        if symbol.shape[1] < places:
            symbol = np.repeat(symbol[:, :1], places, axis=1)
        codes = codes << _symbol_bits(size) | symbol
    return codes, vectors @ random.normal(size=size)


def _strings_column(middle: np.ndarray, places: int) -> Callable[[Column], Column]:
    """Function from vectors to their hash strings (code, along) in all trees, seen from ``middle``."""

    @F.arrow_udf("array<struct<code: long, along: double>>")
    def strings(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), TREES, places), np.int64)
        along = np.zeros((len(vectors), TREES, places))
        for start in range(0, len(vectors), 2048):
            moved = _matrix(vectors.slice(start, 2048), len(middle)) - middle
            for tree in range(TREES):
                part = slice(start, start + len(moved))
                codes[part, tree], direction = hash_strings(moved.astype(np.float64), tree, places)
                along[part, tree] = direction[:, None]
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * TREES * places
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(codes.ravel()), pa.array(along.ravel())], ["code", "along"]))

    return strings


def climb(places: DataFrame, index: DataFrame, size: int) -> DataFrame:
    """Add ``reach`` to every place (query_id, code) of a query: how many rows it sees on each side.

    The climb stops for all places of a query at once: at the shortest prefix
    length at which fewer than ``ENOUGH`` rows share a prefix with it. Each place
    sees the rows that share that prefix; what is left is dealt evenly and
    goes to the rows that stand next in the arrays.
    """
    lengths = F.explode(F.array(*(F.struct(F.lit(k).alias("length"), F.shiftright("code", _symbol_bits(size) * (_rotations(size) - k)).alias("prefix")) for k in range(1, _rotations(size) + 1))))
    shared = index.select(lengths.alias("p")).groupBy("p.length", "p.prefix").agg(F.count("*").alias("n"))
    held = places.select("query_id", "code", lengths.alias("p")).select("query_id", "code", "p.*").join(shared, ["length", "prefix"])
    held = held.withColumn("total", F.sum("n").over(Window.partitionBy("query_id", "length"))).where(F.col("total") < ENOUGH)
    # Shorter prefixes are shared by more rows, so the largest numbers are those of the last step.
    own = held.groupBy("query_id", "code").agg(F.max("n").alias("n"))
    total = held.groupBy("query_id").agg(F.max("total").alias("total"))
    rest = (ENOUGH - F.coalesce("total", F.lit(0))) / (2 * TREES * PLACES)
    reached = places.join(own, ["query_id", "code"], "left").join(total, "query_id", "left")
    return reached.withColumn("reach", (F.coalesce("n", F.lit(0)) + F.ceil(rest)).cast("long")).drop("n", "total")


def _see_around(batches: Iterator[pa.RecordBatch], size: int, most: int) -> Iterator[pa.RecordBatch]:
    """Sorted rows (query_id, reach, vec_id, vector): the ``most`` nearest within each query's reach.

    Only as many rows as a query can still reach are held at a time.
    """
    ids, vectors, dropped = np.zeros(0, np.int64), np.zeros((0, size), np.float32), 0
    waiting: deque[tuple[int, int, int, np.ndarray]] = deque()

    def answer(everything: bool) -> pa.RecordBatch:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while waiting and (everything or waiting[0][0] + waiting[0][1] <= dropped + len(ids)):
            place, reach, query, vector = waiting.popleft()
            seen = slice(max(0, place - reach - dropped), place + reach - dropped)
            near, rows = np.unique(ids[seen], return_index=True)  # a window may reach into the next tree
            distance = np.sqrt(((vectors[seen][rows].astype(np.float64) - vector.astype(np.float64)) ** 2).sum(axis=1))
            best = np.argsort(distance, kind="stable")[:most]
            out.append((np.full(len(best), query), near[best], distance[best]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "same_as", "score"])

    for batch in batches:
        rows = _matrix(batch.column(3), size)
        queries = batch.column(0)
        asks = queries.is_valid().to_numpy(zero_copy_only=False)
        place = dropped + len(ids) + np.cumsum(~asks)
        for k in np.flatnonzero(asks):
            waiting.append((int(place[k]), batch.column(1)[int(k)].as_py(), queries[int(k)].as_py(), rows[k]))
        ids = np.concatenate((ids, batch.column(2).to_numpy(zero_copy_only=False)[~asks].astype(np.int64)))
        vectors = np.concatenate((vectors, rows[~asks]))
        yield answer(False)
        spare = (waiting[0][0] if waiting else dropped + len(ids)) - ENOUGH - dropped  # no reach is longer
        if spare > 0:
            ids, vectors, dropped = ids[spare:], vectors[spare:], dropped + spare
    yield answer(True)


def nearest(vectors: DataFrame, queries: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest found rows (by Euclidean distance) of each query, ties to the smaller id.

    ``vectors`` has vec_id and embedding; ``queries`` marks the rows to search
    for. Every row is indexed. Equal vectors stand in the trees once, with the
    k + 1 smallest ids that share them, so copies crowd nothing out and any
    number of them costs one row. Unusable vectors take no part; vectors of
    different lengths compare as if filled up with zeros.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")).where("vec_id is not null").where(usable(F.col("embedding"))).distinct()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    first = rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
    members = stored(first.withColumn("same_as", F.min("vec_id").over(Window.partitionBy("embedding"))), "vector-copies")
    size = members.agg(F.max(F.size("embedding"))).first()[0] or 1
    middle = np.zeros(size, np.float32)
    for row in members.where("n = 1").select(F.posexplode("embedding").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("x")).collect():
        middle[row["at"]] = row.x

    string = F.explode("strings").alias("s")
    index = stored(members.where("n = 1").select("vec_id", "embedding", _strings_column(middle, 1)("embedding").alias("strings")), "vector-strings")
    index = index.select("vec_id", "embedding", string).select("s.*", F.lit(None).cast("long").alias("query_id"), F.lit(None).cast("long").alias("reach"), "vec_id", "embedding")
    asked = rows.where(queries).select(F.col("vec_id").alias("query_id"), "embedding", F.array_distinct(_strings_column(middle, PLACES)("embedding")).alias("strings"))
    places = stored(asked.select("query_id", "embedding", string).select("s.*", "query_id", F.lit(None).cast("long").alias("vec_id"), "embedding"), "vector-places")
    order = ["code", "along", F.coalesce("vec_id", "query_id")]
    trees = index.unionByName(climb(places, index, size)).repartitionByRange(*order).sortWithinPartitions(*order)
    sight = trees.select("query_id", "reach", "vec_id", "embedding")
    seen = sight.mapInArrow(lambda batches: _see_around(batches, size, k + 1), "query_id long, same_as long, score double")
    found = seen.groupBy("query_id", "same_as").agg(F.min("score").alias("score"))
    ranked = found.join(members.select("same_as", "vec_id"), "same_as").where("vec_id != query_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest found rows of every hundredth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
