"""Exact n-gram Jaccard join with partition signatures (PartEnum).

A document is the set of its five-word shingles. For each band of set sizes the
shingle domain is cut into parts by hash. Two sets of one band that are similar
enough differ in fewer shingles than they have parts, so they agree on a whole
part and share its signature. Common signatures, such as those of a passage that
many documents quote, are left out as far as the count of parts allows.

Sets that share a signature are compared with one leading set of that bucket.
What each has in common with the leader then bounds what any two of them can
share. Only sets that are not connected by then and may still be similar are
compared with each other, so a bucket of thousands needs few further comparisons
and every group of connected sets is found whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from martops.llm import text_arrays as ta
from martops.session import read_table, stored

WORDS = 5
#: Least similarity as a fraction: 75 of 100.
LIKE, OF = 75, 100
#: Sets up to this size have one part per shingle.
SINGLE = 16


def most_differing(size: int | np.ndarray) -> int | np.ndarray:
    """Most shingles in which a set of ``size`` and a similar set that is no smaller can differ."""
    return size * (OF - LIKE) // LIKE


def band_parts(band: int) -> int:
    """Number of parts for sets of SINGLE * 2**band shingles up to twice as many.

    The fewest parts for which a set leaves more of them filled than can
    differ, by eight standard deviations of the random hash.
    """
    low, high = SINGLE << band, SINGLE << (band + 1)

    def enough(parts: int) -> bool:
        for size in (low, high):
            x = size / parts
            spread = sqrt(max(0.0, parts * (exp(-x) - (1 + x) * exp(-2 * x))))
            if parts * (1 - exp(-x)) - 8 * spread <= most_differing(size) + 1:
                return False
        return True

    parts = high // 3
    while not enough(parts):
        parts += max(1, parts // 50)
    return parts


_PARTS = [band_parts(band) for band in range(44)]


def set_signatures(shingles: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(band, spare, signatures) of one set of distinct shingle hashes, for every band in which it may meet a similar set.

    The smaller set of a pair fixes the band. ``spare`` signatures of a band,
    the most common ones, are not needed to meet every similar set.
    """
    size = len(shingles)
    smallest = -(-size * LIKE // OF)
    bands = {max(-1, (x // SINGLE).bit_length() - 1) if x > SINGLE else -1 for x in (smallest, size)}
    out = []
    for band in sorted(bands):
        if band < 0:
            signatures = ta.mix(shingles)
        else:
            part = ta.mix(shingles ^ np.uint64(band + 1)) % np.uint64(_PARTS[band])
            order = np.argsort(part, kind="stable")
            first = np.flatnonzero(np.concatenate(([True], np.diff(part[order]) != 0)))
            signatures = ta.mix(np.add.reduceat(ta.mix(shingles[order]), first) + part[order][first] * np.uint64(64) + np.uint64(band + 1))
        # The smaller set of a pair that meets here has at most the band's largest size.
        differing = most_differing(min(size, SINGLE << (band + 1)))
        out.append((band, len(signatures) - differing - 1, signatures))
    return out


@F.arrow_udf(StructType().add("size", IntegerType()).add("key", LongType()))
def set_key(text: pa.Array) -> pa.Array:
    """Size of each text's shingle set, and a key that equal sets share."""
    sizes, keys = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for found, first in _distinct(text):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ta.mix(found), dtype=np.uint64)))
        sizes.append(np.diff(first))
        keys.append(total[first[1:]] - total[first[:-1]])
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes), pa.int32()), pa.array(np.concatenate(keys).view(np.int64))], ["size", "key"])


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to rows (key, signature, band), the band and its spare count in one number."""
    for batch in batches:
        for found, first in _distinct(batch.column(0)):
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ta.mix(found), dtype=np.uint64)))
            totals = total[first[1:]] - total[first[:-1]]
            keys, signatures, bands = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
            for start, end, key in zip(first[:-1], first[1:], totals, strict=True):
                for band, spare, part in set_signatures(found[start:end]) if end > start else []:
                    keys.append(np.full(len(part), key))
                    signatures.append(part)
                    bands.append(np.full(len(part), spare * 64 + band + 1, np.int32))
            columns = [np.concatenate(keys).view(np.int64), np.concatenate(signatures).view(np.int64), np.concatenate(bands)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "signature", "band"])


def _distinct(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of a slice of texts, text by text, and where each text's start."""
    for texts in ta.slices(text):
        found, owner = ta.shingles(ta.words(texts), WORDS)
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        yield found[new], np.searchsorted(owner[new], np.arange(len(texts.offsets)))


@F.arrow_udf(ArrayType(LongType()))
def shingle_set(text: pa.Array) -> pa.Array:
    """The distinct shingle hashes of whole texts."""
    parts = list(_distinct(text))
    sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(first) for _, first in parts)])
    values = np.concatenate([np.zeros(0, np.uint64), *(found for found, _ in parts)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(values.view(np.int64)))


#: Up to so many ids, 32 MB, a list of them is broadcast.
_BROADCAST_IDS = 4_000_000


def needed_signatures(signatures: DataFrame) -> DataFrame:
    """The signatures that can bring a set together with a similar one.

    ``signatures`` has key, signature and band (with the spare count). Those of
    one set alone go first; then each set leaves out its most common ones, as
    many as it can spare. All sets rank signatures alike, so similar sets keep a
    common one.
    """
    bucket = Window.partitionBy("signature")
    shared = (
        signatures.withColumn("n", F.count("*").over(bucket)).withColumn("least", F.min("key").over(bucket)).withColumn("most", F.max("key").over(bucket))
        .where("least != most").select("key", "signature", "band", "n").distinct()
    )
    common_first = Window.partitionBy("key", "band").orderBy(F.desc("n"), "signature")
    ranked = shared.withColumn("place", F.row_number().over(common_first))
    return ranked.where(F.col("place") > F.shiftright("band", 6)).select("key", "signature")


def _alike(common: Column, one: Column, other: Column) -> Column:
    """The similarity test, from the intersection and both sizes."""
    return OF * common >= LIKE * (one + other - common)


def _with_common(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``common``, the number of shared shingles, to pairs (a, b)."""
    one = sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(one, "a").join(other, "b")
    return both.withColumn("common", F.size(F.array_intersect("of_a", "of_b"))).drop("of_a", "of_b")


def links(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets which share a bucket.

    ``buckets`` has key and signature, ``sets`` key, size, shared (shingles that
    other sets have too) and shingles. Two sets that the links to their buckets'
    leaders connect already are not compared again.
    """
    facts = buckets.join(sets.select("key", "size", "shared"), "key")
    leader = F.min(F.struct(F.col("size") - F.col("shared"), "key")).over(Window.partitionBy("signature"))
    led = stored(facts.withColumn("leader", leader["key"]), "jaccard-buckets")
    pairs = led.where("key != leader").select(F.col("key").alias("a"), F.col("leader").alias("b")).distinct()
    tested = _with_common(pairs, sets).join(sets.select(F.col("key").alias("a"), F.col("size").alias("size_a")), "a").join(sets.select(F.col("key").alias("b"), F.col("size").alias("size_b")), "b")
    tested = stored(tested.select("a", "b", "common", _alike(F.col("common"), F.col("size_a"), F.col("size_b")).alias("linked")), "jaccard-leaders")
    # Sets that meet under one leader do so in many buckets; they are paired once for all of these.
    met = led.where("key != leader").groupBy("leader", "key", "size", "shared").agg(F.collect_set("signature").alias("met"))
    members = met.join(tested.select(F.col("a").alias("key"), F.col("b").alias("leader"), "common", "linked"), ["key", "leader"])
    joined = components(tested.where("linked").select("a", "b")).select(F.col("node").alias("key"), "component")
    members = stored(members.join(joined, "key", "left").withColumn("component", F.coalesce("component", "key")), "jaccard-members")
    side = lambda x: members.select("leader", *(F.col(c).alias(f"{c}_{x}") for c in ("key", "size", "shared", "common", "linked", "component", "met")))
    least, rest = F.least("common_a", "common_b"), F.least(F.col("shared_a") - F.col("common_a"), F.col("shared_b") - F.col("common_b"))
    # One of the two is not linked to the leader; a pair of such sets is taken once.
    once = ~F.col("linked_a") & (F.col("linked_b") | (F.col("key_a") < F.col("key_b")))
    possible = _alike(F.least(least + rest, "size_a", "size_b"), F.col("size_a"), F.col("size_b"))
    apart = (F.col("component_a") != F.col("component_b")) & once & possible & F.arrays_overlap("met_a", "met_b")
    others = side("a").where("not linked_a").join(side("b"), "leader").where(apart)
    others = stored(others.select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), "size_a", "size_b").distinct(), "jaccard-others")
    more = _with_common(others, sets).where(_alike(F.col("common"), F.col("size_a"), F.col("size_b")))
    return tested.where("linked").select("a", "b").union(more.select("a", "b"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) with the smallest node each node of ``edges`` (a, b) is connected to.

    Every round hangs each node's larger neighbours on its smallest one, then
    each node and its smaller neighbours likewise, until nothing changes. Only
    minima are aggregated, so hubs need no more memory than other nodes.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "component-edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("x"), "a", "m")
        edges = stored(small.select(F.col("x").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _short_list(ids: DataFrame) -> DataFrame:
    """Ids, to be broadcast if their count allows it, so that texts need not be shuffled."""
    return F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids


def compared_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """key, size, shared and shingles of the ``wanted`` sets (key, doc_id) that may have a similar one.

    ``shared`` counts the shingles that other wanted sets have too. Texts stay
    where they are if the list of ids is short enough to go to them.
    """
    sets = documents.join(_short_list(wanted.select("doc_id").distinct()), "doc_id").select(set_key("text").alias("s"), shingle_set("text").alias("shingles"))
    sets = stored(sets.select("s.key", "s.size", "shingles").join(wanted.select("key"), "key").dropDuplicates(["key"]), "jaccard-shingles")
    owners = F.count("*").over(Window.partitionBy("shingle"))
    shared = sets.select("key", F.explode("shingles").alias("shingle")).withColumn("n", owners).where("n > 1").groupBy("key").agg(F.count("*").alias("shared"))
    return sets.join(shared, "key").where(OF * F.col("shared") >= LIKE * F.col("size"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    Documents link when the intersection of their shingle sets is at least
    LIKE / OF of the union; component_id is the smallest doc_id reachable by
    links. Texts without words, null ones too, have no shingles and no links.
    Repeated rows are copies of each other.
    """
    documents = documents.select("doc_id", "text")
    rows = stored(documents.select("doc_id", set_key("text").alias("s")).select("doc_id", "s.size", "s.key"), "jaccard-sets")
    first = rows.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    signatures = documents.select("text").mapInArrow(_signature_rows, "key long, signature long, band int")
    buckets = stored(needed_signatures(signatures), "jaccard-signatures")
    wanted = stored(buckets.select("key").distinct().join(first, "key").select("key", F.col("first").alias("doc_id")), "jaccard-wanted")
    sets = stored(compared_sets(documents, wanted), "jaccard-compared")
    ids = wanted.select("key", "doc_id")
    edges = links(buckets, sets).join(ids.select(F.col("key").alias("a"), F.col("doc_id").alias("x")), "a").join(ids.select(F.col("key").alias("b"), F.col("doc_id").alias("y")), "b")
    joined = components(edges.select(F.col("x").alias("a"), F.col("y").alias("b")))
    together = first.join(joined, F.col("first") == F.col("node"), "left").select("key", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("size") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return rows.join(together, "key", "left").select("doc_id", F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"))


def keep_one(documents: DataFrame) -> DataFrame:
    """``documents`` with one of each group of similar ones: that with the smallest doc_id.

    Rows that repeat a doc_id count as copies of one another. Texts without
    words and rows without an id all stay.
    """
    groups = stored(similar_documents(documents), "jaccard-groups")
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "jaccard-repeated")
    kept = documents.join(_short_list(stored(gone, "jaccard-gone")), "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(_short_list(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(_short_list(repeated), "doc_id", "left_anti").unionByName(once)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return similar_documents(read_table(spark, folder, "documents"))
