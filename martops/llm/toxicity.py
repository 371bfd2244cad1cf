"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and their beginnings, so that a stem counts
whatever ending it carries.
Besides a weight per term, the machine learns a short vector per term; the
products of two terms' vectors score the pair, such as an insult beside the
mention of a group, which weights that only add up cannot tell apart.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martops.llm import text_arrays as ta
from martops.session import read_table

#: Hash bins for terms, length of a term's vector.
BINS = 1 << 18
FACTORS = 6
#: Most labelled documents to fit on, taken in hash order.
TRAINING_ROWS = 12_000
#: Word beginnings that are terms too, in bytes.
BEGINNINGS = (4, 5, 6, 8)
#: A bin takes part when so many training documents have it.
LEAST_DOCUMENTS = 5
#: Pull towards zero on weights and vectors, against the gradient: terms that explain too little end at zero.
WEIGHT_PULL, VECTOR_PULL = 1e-3, 2e-4
#: Score from which a document counts as toxic.
THRESHOLD = 0.3


def text_terms(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text: bins (of ``known`` only, if given), and where each text's bins start."""
    bins, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for texts in ta.slices(column):
        found = ta.words(texts, ta.LETTERS)
        keys = []
        for hashed in (found.hash, *(found.beginnings(size) for size in BEGINNINGS)):
            bin_ = (hashed % np.uint64(BINS)).astype(np.int64)
            use = slice(None) if known is None else known[bin_]
            keys.append(found.text[use].astype(np.int64) * BINS + bin_[use])
        keys = np.unique(np.concatenate(keys))
        bins.append((keys % BINS).astype(np.int32))
        sizes.append(np.bincount(keys // BINS, minlength=len(texts.offsets) - 1))
    return np.concatenate(bins), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the rows between neighbouring offsets, also for empty ranges."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class FactorizationMachine(NamedTuple):
    """Bias, weight per bin and vector per bin."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        v = self.vectors[bins]
        pairs = _sums(v, offsets) ** 2 - _sums(v * v, offsets)
        return self.bias + _sums(self.weights[bins], offsets) + 0.5 * pairs.sum(axis=1)

    def scores(self, column: pa.Array) -> np.ndarray:
        known, out = (self.weights != 0) | self.vectors.any(axis=1), []
        for start in range(0, len(column), 256):
            out.append(self.margins(*text_terms(column.slice(start, 256), known)))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30))) if out else np.zeros(0)


def _stepped(values: np.ndarray, slope: np.ndarray, step: np.ndarray, pull: float) -> np.ndarray:
    """Values after one step down the slope and towards zero, where they stop."""
    moved = values - step * slope
    return np.sign(moved) * np.maximum(np.abs(moved) - step * pull, 0)


def fit_machine(bins: np.ndarray, offsets: np.ndarray, labels: np.ndarray, epochs: int = 12, seed: int = 7) -> FactorizationMachine:
    """Logistic loss, mini-batches of 64 documents, AdaGrad steps.

    Every bin but the rarest takes part, whatever it tells alone: a term may
    matter only beside another one.
    """
    known = np.bincount(bins, minlength=BINS) >= LEAST_DOCUMENTS
    keep = known[bins]
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    bins = bins[keep]
    random = np.random.default_rng(seed)
    rate = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    bias, weights = float(np.log(rate / (1 - rate))), np.zeros(BINS)
    vectors = random.normal(0, 0.01, (BINS, FACTORS)) * known[:, None]
    w_seen, v_seen = np.full(BINS, 1e-4), np.full((BINS, FACTORS), 1e-3)
    lengths = np.diff(offsets)
    for _ in range(epochs if len(labels) else 0):
        for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            size = lengths[rows]
            part = np.concatenate(([0], np.cumsum(size)))
            b = bins[np.repeat(offsets[rows] - part[:-1], size) + np.arange(part[-1])]
            model = FactorizationMachine(bias, weights, vectors)
            error = 1 / (1 + np.exp(-np.clip(model.margins(b, part), -30, 30))) - labels[rows]
            v = vectors[b]
            spread = np.repeat(error, size)
            summed = np.repeat(_sums(v, part), size, axis=0)
            at, inverse = np.unique(b, return_inverse=True)
            g = np.zeros((len(at), 1 + FACTORS))
            for k, part_of in enumerate((spread, *(spread[:, None] * (summed - v)).T)):
                g[:, k] = np.bincount(inverse, part_of, len(at))
            g /= len(rows)
            g[:, 1:] += 1e-4 * vectors[at]
            w_seen[at] += g[:, 0] ** 2
            v_seen[at] += g[:, 1:] ** 2
            weights[at] = _stepped(weights[at], g[:, 0], 0.1 / np.sqrt(w_seen[at]), WEIGHT_PULL)
            vectors[at] = _stepped(vectors[at], g[:, 1:], 0.02 / np.sqrt(v_seen[at]), VECTOR_PULL)
            bias -= 0.02 * float(error.mean())
    return FactorizationMachine(bias, weights.astype(np.float32), vectors.astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """Rows kept from training, for measuring accuracy: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids outside the held-out quarter, in hash order: (doc_id, label).

    An id with several labels takes the highest.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    one_each = usable.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    return one_each.orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(rows)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on at most ``TRAINING_ROWS`` labelled documents.

    Only the sampled documents' term bins reach Spark's driver. Without labelled
    documents every text scores near 0.
    """

    @F.arrow_udf("array<int>")
    def terms(column: pa.Array) -> pa.Array:
        bins, offsets = text_terms(column)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(bins))

    sample = F.broadcast(training_sample(labels, "toxic", TRAINING_ROWS))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").select(terms("text").alias("terms"), "label").toArrow()
    lists = rows.column("terms").combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    if not len(lists):
        return fit_machine(np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return fit_machine(lists.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(sizes))), rows.column("label").to_numpy())


def toxicity_score(machine: FactorizationMachine, text: Column) -> Column:
    """Chance that a text is toxic, 0 to 1, from the whole text."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(machine.scores(column))

    return score(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``documents``.

    Null and empty texts score as texts without terms: the bias alone. A null
    doc_id is kept and never trained on.
    """
    machine = fit_toxicity(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(machine, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score as toxic."""
    machine = fit_toxicity(documents, labels)
    return documents.where(toxicity_score(machine, F.col("text")) < THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
