"""Text quality from document statistics: ridge regression on random Fourier features.

Each text becomes a short row of shape statistics. Random Fourier features make
ridge regression on them behave like a Gaussian-kernel machine, whose normal
equations are sums over rows: partitions add up their share and only the sums
meet. An isotonic fit then turns raw scores into chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from martops.llm import text_arrays as ta
from martops.llm.toxicity import held_out
from martops.session import read_table, stored

#: Number of Fourier features, kernel width in standard deviations, ridge penalty per row.
FEATURES = 256
WIDTH = 4.0
PENALTY = 1e-4
#: Most partial sums that travel to Spark's driver, each of about FEATURES ** 2 numbers.
PARTIAL_SUMS = 16
#: Score from which a text counts as good.
THRESHOLD = 0.7

_BYTE = np.arange(256)
#: Byte classes whose shares are statistics.
_CLASSES = np.array([
    np.isin(_BYTE, [9, 32]),
    np.isin(_BYTE, [10, 13]),
    (_BYTE >= 48) & (_BYTE < 58),
    (_BYTE >= 65) & (_BYTE < 91),
    (_BYTE >= 97) & (_BYTE < 123),
    _BYTE > 127,
    np.isin(_BYTE, list(b".,;:?'\"-()")),
    np.isin(_BYTE, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
])
STATISTICS = len(_CLASSES) + 9


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; all 0 for null, empty and blank texts."""
    out = np.zeros((len(column), STATISTICS))
    for texts in ta.slices(column):
        found = ta.words(texts)
        count = len(texts.offsets) - 1
        lengths = np.maximum(np.diff(texts.offsets), 1)
        totals = np.zeros((len(_CLASSES), len(texts.data) + 1))
        np.cumsum(_CLASSES[:, texts.data], axis=1, out=totals[:, 1:])
        shares = (totals[:, texts.offsets[1:]] - totals[:, texts.offsets[:-1]]) / lengths
        n_words = np.diff(found.first_word)
        many = np.maximum(n_words, 1)
        per_text = lambda x: np.bincount(found.text, x, minlength=count) / many
        size = (found.end - found.start).astype(float)
        mean = per_text(size)
        spread = np.sqrt(np.maximum(per_text(size**2) - mean**2, 0))
        order = np.lexsort((found.hash, found.text))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(found.hash[order]) != 0) | (np.diff(found.text[order]) != 0)
        distinct = np.bincount(found.text[order][new], minlength=count) / np.sqrt(many) / np.sqrt(np.sqrt(many))
        same = np.zeros(len(size))
        same[1:] = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
        last = texts.data[found.end - 1]
        odd_end = (_CLASSES[7][last]).astype(float)
        sentence_end = np.isin(last, list(b".?!")).astype(float)
        long_word = (size > 20).astype(float)
        phrases, owner = ta.shingles(found, 3)
        keys = np.unique(np.column_stack((owner.astype(np.uint64), phrases)), axis=0)[:, 0] if len(owner) else owner
        fresh = np.bincount(keys.astype(np.int64), minlength=count) / np.maximum(np.bincount(owner, minlength=count), 1)
        rows = np.column_stack((shares.T, np.log1p(n_words), mean / 10, spread / 10, distinct, per_text(same), per_text(odd_end), per_text(sentence_end), per_text(long_word), fresh))
        out[texts.first : texts.first + count] = rows * (n_words > 0)[:, None]
    return out


class QualityModel(NamedTuple):
    """Scaling of the statistics, Fourier projection, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray = np.array([0.0, 1.0])
    chance: np.ndarray = np.array([0.0, 1.0])

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(11)
        directions = random.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.column_stack((np.cos(scaled @ directions + phases) * np.sqrt(2 / FEATURES), np.ones(len(rows))))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Raw ridge scores, calibrated."""
        return np.interp(self.features(rows) @ self.weights, self.raw, self.chance)


def _as_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS)


def pool_adjacent(raw: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of ``mean`` over ascending ``raw``: block centres and their values."""
    blocks: list[list[float]] = []  # value, weight, centre
    for x, y, w in zip(raw, mean, weight, strict=True):
        blocks.append([float(y), float(w), float(x)])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            y2, w2, x2 = blocks.pop()
            y1, w1, x1 = blocks[-1]
            blocks[-1] = [(y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2, (x1 * w1 + x2 * w2) / (w1 + w2)]
    return np.array([b[2] for b in blocks]), np.array([b[0] for b in blocks])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``labelled`` (statistics array<double>, label double).

    Without labelled rows every score is 0.
    """
    moments = labelled.select(
        *(f(F.col("statistics")[i]).alias(f"{name}{i}") for i in range(STATISTICS) for name, f in (("mean", F.mean), ("std", F.stddev_pop)))
    ).first()
    mean = np.array([moments[f"mean{i}"] or 0.0 for i in range(STATISTICS)])
    scale = np.array([moments[f"std{i}"] or 1.0 for i in range(STATISTICS)])
    model = QualityModel(mean, scale, np.zeros(FEATURES + 1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                x = model.features(_as_rows(part.column(0)))
                total += x.T @ np.column_stack((x, part.column(1).to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    sums = labelled.select("statistics", "label").mapInArrow(add_up, "total binary").withColumn("part", F.spark_partition_id())
    partial = sums.repartition(PARTIAL_SUMS, "part").sortWithinPartitions("part").select("total").mapInArrow(combine, "total binary")
    total = sum((np.frombuffer(row.total).reshape(FEATURES + 1, FEATURES + 2) for row in partial.collect()), np.zeros((FEATURES + 1, FEATURES + 2)))
    rows = total[-1, -2]
    if not rows:
        return model
    penalty = PENALTY * rows / FEATURES * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-9
    model = model._replace(weights=np.linalg.solve(total[:, :-1] + penalty, total[:, -1]), raw=np.array([-9.0, 9.0]), chance=np.array([-9.0, 9.0]))
    bins = (
        labelled.select(F.round(quality_score(model, F.col("statistics")), 3).alias("raw"), "label")
        .groupBy("raw").agg(F.mean("label").alias("mean"), F.count("*").alias("n")).orderBy("raw").toPandas()
    )
    raw, chance = pool_adjacent(bins["raw"].to_numpy(), bins["mean"].to_numpy(), bins["n"].to_numpy())
    # Beyond the outermost blocks the curve still rises a little, so that no ranking is lost.
    raw, chance = np.concatenate(([raw[0] - 1], raw, [raw[-1] + 1])), np.clip(chance, 0.01, 0.99)
    return model._replace(raw=raw, chance=np.concatenate(([0.0], chance, [1.0])))


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """The model's score from a column of text statistics."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(_as_rows(column)))

    return score(statistics)


@F.arrow_udf(ArrayType(DoubleType()))
def statistics_column(text: pa.Array) -> pa.Array:
    """``text_statistics`` as a column."""
    rows = text_statistics(text)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * STATISTICS), pa.array(rows.ravel()))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``documents``.

    Texts are read once; training and scoring use their stored statistics. Null,
    empty and blank texts share one row of zeros and so one score. An id with
    several labels takes the highest; the held-out quarter is never trained on.
    """
    rows = stored(documents.select("doc_id", statistics_column("text").alias("statistics")), "text-statistics")
    known = labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    model = fit_quality(rows.join(known, "doc_id").select("statistics", "label"))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), quality_score(model, F.col("statistics"))))
    scored = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
