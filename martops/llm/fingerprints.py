"""Document fingerprints: quartile digests of hashed byte triplets.

A text's triplets are counted in hash buckets; each bucket is encoded by the
quartile its count falls into, with the text's length on a log scale in front.
An edit changes a few counts, so digests of similar texts differ little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martops.llm.text_arrays import mix
from martops.session import read_table

#: Hash buckets of a digest; two bits each.
BUCKETS = 512
#: Share of the difference score that the length may make up.
LENGTH_SHARE = 0.1
_CODES = (mix(np.arange(1, 769, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.uint16).reshape(3, 256)
_PIECE = 1 << 20


def digest(data: bytes) -> np.ndarray:
    """Log-scaled length, then the quartile (0 to 3) of each bucket's triplet count."""
    whole = np.frombuffer(data, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(0, len(whole) - 2), _PIECE):
        b = whole[start : start + _PIECE + 2]
        counts += np.bincount(_CODES[0][b[:-2]] ^ _CODES[1][b[1:-1]] ^ _CODES[2][b[2:]], minlength=BUCKETS)
    ordered = np.sort(counts)
    cuts = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    code = np.empty(BUCKETS + 1, np.uint8)
    code[0] = min(255, round(8 * np.log2(len(data) + 1)))
    code[1:] = (counts > cuts[0]).astype(np.uint8) + (counts > cuts[1]) + (counts > cuts[2])
    return code


def as_text(code: np.ndarray) -> str:
    """A digest as hexadecimal text: one byte of length, then four buckets a byte."""
    quarters = code[1:].reshape(-1, 4)
    return (bytes([code[0]]) + (quarters @ np.array([64, 16, 4, 1], np.uint8)).astype(np.uint8).tobytes()).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, down to 0: one less the bounded difference score."""
    buckets = np.abs(a[1:].astype(np.int16) - b[1:]).sum() / (3 * BUCKETS)
    length = min(1.0, abs(int(a[0]) - int(b[0])) / 64)
    return float(max(0.0, 1 - (1 - LENGTH_SHARE) * buckets - LENGTH_SHARE * length))


def replace_end(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    size = len(text) // 4
    return text[: len(text) - size] + following[:size]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, ahead) in order: each row of the partition against the one after it."""
    names = [part.split()[0] for part in _RESULT.split(", ")]
    last = None
    for batch in batches:
        rows = []
        for doc_id, text, ahead in zip(*(batch.column(k) for k in range(3)), strict=True):
            text = text.as_py() or ""
            code = digest(text.encode())
            if last is not None and not last[3]:
                edited = replace_end(last[1], text)
                data = edited.encode()
                changed = digest(data)
                rows.append((last[0], len(last[1]), hashlib.sha256(data).hexdigest(), as_text(last[2]), as_text(changed), likeness(last[2], changed), likeness(last[2], code)))
            last = (doc_id.as_py(), text, code, ahead.as_py())
        columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def compare_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and compare it with an edited form and with the next document.

    Next is by ascending doc_id (null first, then by text), after the last
    comes the first. Null texts are empty. Texts are shuffled once, into ranges
    of ids; the first rows of a range also go to the end of the range before.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ids = documents.select(place.alias("place"))
    cuts = np.unique(np.array(ids.agg(F.percentile_approx("place", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0] or [], np.int64))

    @F.arrow_udf("int")
    def range_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, places.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    firsts = sorted((row.range, row.first) for row in ids.groupBy(range_of("place").alias("range")).agg(F.min("place").alias("first")).collect())
    before = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    # At most one row per range.
    borders = F.broadcast(spark.createDataFrame(before, "border long, previous int"))
    rows = documents.select("doc_id", "text", place.alias("place")).join(borders, F.col("place") == F.col("border"), "left")
    rows = rows.withColumn("range", range_of("place"))
    own, extra = F.struct(F.col("range").alias("to"), F.lit(False).alias("ahead")), F.struct(F.col("previous").alias("to"), F.lit(True).alias("ahead"))
    sent = rows.select("doc_id", "text", "place", F.explode(F.when(F.col("previous").isNull(), F.array(own)).otherwise(F.array(own, extra))).alias("x"))
    in_order = sent.select("doc_id", "text", "x.ahead", "place", "x.to").repartitionById(parts, "to").sortWithinPartitions("ahead", "place", "text")
    return in_order.select("doc_id", "text", "ahead").mapInArrow(_compare_neighbours, _RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to an edited form and to the next document."""
    return compare_fingerprints(read_table(spark, folder, "documents"))
