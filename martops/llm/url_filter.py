"""URL filter: host and path rules first, a character language-model ratio for the rest.

URLs that a rule decides teach two variable-order Markov models of characters,
one of accepted and one of rejected URLs. A URL that no rule covers is judged by
the difference of its mean log-likelihoods, against a threshold calibrated on
labelled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martops.llm import text_arrays as ta
from martops.session import read_table, stored

#: Longest context, in bytes.
ORDER = 5
#: Bytes of URLs that are scored together.
TOGETHER = 1 << 14
#: Weight of the shorter context's estimate, in observations.
BACKOFF = 2.0
#: One labelled URL in this many is held out to calibrate the threshold.
CALIBRATION_SHARE = 5


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block


#: The crawl's standing rules.
RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty without one."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return rule, verdict


def _context_keys(texts: ta.Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length: 64-bit keys of (context, next byte) and of the context, per byte."""
    data = texts.data.astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(texts.offsets[:-1], np.diff(texts.offsets))
    context = np.zeros(len(data), np.uint64)
    for k in range(ORDER + 1):
        if k:
            previous = np.zeros(len(data), np.uint64)
            previous[k:] = data[:-k] + np.uint64(1)
            context = ta.mix(context + np.where(place >= k, previous, np.uint64(0)))
        yield ta.mix(context ^ (data + np.uint64(256 * (k + 1)))).view(np.int64), ta.mix(context ^ np.uint64(k)).view(np.int64)


def _all_keys(texts: ta.Texts) -> np.ndarray:
    return np.concatenate([keys for both in _context_keys(texts) for keys in both])


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        accepted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for texts in ta.slices(batch.column(0), 1 << 16):
            side = np.repeat(accepted[texts.first : texts.first + len(texts.offsets) - 1], np.diff(texts.offsets))
            keys, at = np.unique(_all_keys(texts), return_inverse=True)
            both = np.bincount(at, minlength=len(keys))
            yes = np.bincount(at, np.tile(side, 2 * (ORDER + 1)), len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(yes), pa.array(both - yes)], ["key", "accepted", "rejected"])


def count_contexts(labelled: DataFrame) -> DataFrame:
    """How often accepted and rejected URLs hold each context and continuation: (key, accepted, rejected).

    ``labelled`` has url and accepted, both without nulls.
    """
    found = labelled.select("url", "accepted").mapInArrow(_count_keys, "key long, accepted long, rejected long")
    return found.groupBy("key").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def _needed_keys(block: pa.Table) -> pa.Table:
    keys = [np.unique(_all_keys(texts)) for texts in ta.slices(block["url"].combine_chunks())]
    keys = np.unique(np.concatenate(keys))
    return pa.table({"block": pa.array(np.full(len(keys), block["block"][0].as_py(), np.int64)), "key": pa.array(keys)})


def _ratios(column: pa.Array, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean log-likelihood under the accepted model minus that under the rejected one; ``keys`` are sorted."""
    keys, counts = np.append(keys, np.iinfo(np.int64).max), np.column_stack((counts, np.zeros(2)))

    def seen(wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, counts[:, at], 0)

    out = np.zeros(len(column))
    for texts in ta.slices(column):
        chance = np.full((2, len(texts.data)), 1 / 256)
        for pair, alone in _context_keys(texts):
            chance = (seen(pair) + BACKOFF * chance) / (seen(alone) + BACKOFF)
        total = np.concatenate(([0.0], np.cumsum(np.log(chance[0]) - np.log(chance[1]))))
        lengths = np.diff(texts.offsets)
        out[texts.first : texts.first + len(lengths)] = (total[texts.offsets[1:]] - total[texts.offsets[:-1]]) / np.maximum(lengths, 1)
    return out


def _score_block(block: pa.Table, known: pa.Table) -> pa.Table:
    keys, counts = np.zeros(0, np.int64), np.zeros((2, 0))
    if known.num_rows:
        known = known.sort_by("key")
        keys, counts = known["key"].to_numpy(), np.stack((known["accepted"].to_numpy(), known["rejected"].to_numpy()))
    ratio = _ratios(block["url"].combine_chunks(), keys, counts)
    return block.drop_columns(["block"]).append_column("ratio", pa.array(ratio))


def with_ratio(pages: DataFrame, contexts: DataFrame) -> DataFrame:
    """``pages`` (page_id, url and more) with the column ``ratio``; 0 for a null or empty URL.

    URLs are dealt into small blocks. Each block asks once for every context in
    it, so neither a common context nor the number of contexts fills a task.
    """
    size = pages.agg(F.sum(F.octet_length("url"))).first()[0] or 0
    rows = pages.withColumn("block", F.pmod(F.xxhash64("page_id", "url"), F.lit(size // TOGETHER + 1)))
    needed = rows.select("block", "url").groupBy("block").applyInArrow(_needed_keys, "block long, key long")
    known = needed.join(contexts, "key").select("block", "key", "accepted", "rejected")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pages.dtypes)
    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score_block, f"{kinds}, ratio double")


def held_out(url: Column) -> Column:
    """Labelled URLs that calibrate the threshold."""
    return F.pmod(F.xxhash64(url), F.lit(CALIBRATION_SHARE)) == 0


def best_threshold(scored: DataFrame) -> float:
    """The ratio with the best balanced accuracy on ``scored`` (ratio, accepted); 0 without URLs of both kinds."""
    bins = (
        scored.select(F.round("ratio", 2).alias("ratio"), "accepted")
        .groupBy("ratio")
        .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
        .orderBy("ratio")
        .toPandas()
    )
    if not len(bins) or not bins["accepted"].sum() or not bins["rejected"].sum():
        return 0.0
    kept = 1 - (bins["accepted"].cumsum() - bins["accepted"]) / bins["accepted"].sum()
    dropped = (bins["rejected"].cumsum() - bins["rejected"]) / bins["rejected"].sum()
    balance = (kept + dropped).to_numpy()
    best = np.flatnonzero(balance >= balance.max() - 1e-12)
    cut = int(best[len(best) // 2])
    below = bins["ratio"].iloc[cut - 1] if cut else bins["ratio"].iloc[cut] - 0.01
    return float((bins["ratio"].iloc[cut] + below) / 2)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge ``pages`` (page_id, url): host, path, rule, verdict and ratio.

    The longest fitting rule decides; where none fits, the model does: ``allow``
    from its threshold up. Null and empty URLs have the ratio 0 and are blocked,
    since nothing can be fetched from them. Repeated rows get the same verdict.
    """
    url = F.col("url")
    parts = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("ruled"))
    label = (F.col("ruled") == "allow").alias("accepted")
    contexts = stored(count_contexts(ruled.where(F.col("ruled").isNotNull() & ~held_out(url)).select("url", label)), "url-contexts")
    judged = stored(with_ratio(ruled, contexts), "url-ratios")
    threshold = best_threshold(judged.where(F.col("ruled").isNotNull() & held_out(url)).select("ratio", label))
    by_model = F.when((F.coalesce(url, F.lit("")) != "") & (F.col("ratio") >= threshold), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "ratio")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every crawled page's URL."""
    return judge_urls(read_table(spark, folder, "pages"))
