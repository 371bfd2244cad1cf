"""Secret scan: known patterns first, then formats learned from what the patterns found.

Values that the patterns catch are labelled credentials. Each kind teaches a
probabilistic automaton, ordinary long words and figures such as dates, versions
and addresses teach two more, and every long token is scored by how much better
a credential format explains it than these.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from martops.llm import text_arrays as ta
from martops.llm.automata import Automaton
from martops.session import read_table, stored

#: Kinds of spans in the order in which they are listed; ``format`` is what the automata add.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Tokens that the automata judge: unbroken runs of the characters and the least length of assigned values.
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
PLAIN = re.compile(r"[A-Za-z]{8,}")
FIGURE = re.compile(r"(?<![\w.+/=-])[0-9]{1,4}(?:[./-][0-9]{1,4}){2,}(?![\w+/=-])", re.ASCII)
#: Kinds of examples that are no credentials.
ORDINARY = ("figure", "plain")
#: Most distinct values of each kind to learn from, in hash order.
EXAMPLES = 1_000
_TOKEN_BYTES = np.array([chr(b).isascii() and (chr(b).isalnum() or chr(b) in "+/_.=-") for b in range(256)])
_SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("value", StringType()))


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of the known patterns; the value of an assignment is what it assigns."""
    found = [("assign", m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(kind, m.start(), m.end(), m[0]) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def token_spans(text: str) -> list[tuple[str, int, int, str]]:
    """The base spans, tokens to judge (``token``) and, beside any of these, the longest ``plain`` word and ``figure``.

    A token that reaches beyond a base span is judged as a whole.
    """
    found = base_spans(text)
    known, at, covered = len(found), 0, 0
    for m in TOKEN.finditer(text):
        while at < known and found[at][1] <= m.start():
            covered, at = max(covered, found[at][2]), at + 1
        if m.end() > covered:
            found.append(("token", m.start(), m.end(), m[0]))
    for kind, pattern in (("plain", PLAIN), ("figure", FIGURE)) if found else ():
        if longest := max(pattern.finditer(text), key=lambda m: m.end() - m.start(), default=None):
            found.append((kind, longest.start(), longest.end(), longest[0]))
    return found


def _worth_a_look(texts: ta.Texts) -> np.ndarray:
    """Which texts of a slice may hold a span: every pattern needs a run of at least 12 token characters."""
    flags = np.zeros(len(texts.offsets) - 1, bool)
    start, end = ta.runs(texts, _TOKEN_BYTES)
    flags[np.searchsorted(texts.offsets, start[end - start >= 12], side="right") - 1] = True
    return flags


def _found(text: pa.Array) -> Iterator[tuple[int, str, list[tuple[str, int, int, str]]]]:
    """Row, whole text and ``token_spans`` of the texts that may hold a span."""
    for texts in ta.slices(text):
        for k in np.flatnonzero(_worth_a_look(texts)):
            whole = texts.data[texts.offsets[k] : texts.offsets[k + 1]].tobytes().decode()
            yield int(texts.first + k), whole, token_spans(whole)


@F.arrow_udf(_SPANS)
def spans_column(text: pa.Array) -> pa.Array:
    """``token_spans`` of every whole text; empty for null and empty texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    rows: list[list[dict]] = [[] for _ in range(len(text))]
    for row, _, found in _found(text):
        rows[row] = [dict(zip(("kind", "start", "end", "value"), span, strict=True)) for span in found]
    return pa.array(rows, kind)


class FormatModel(NamedTuple):
    """Automata of credential kinds and of ordinary text, and the least score of a credential."""

    formats: list[Automaton]
    ordinary: list[Automaton]
    threshold: float

    def score(self, value: str) -> float:
        return max((f.log_likelihood(value) for f in self.formats), default=-99.0) - max(o.log_likelihood(value) for o in self.ordinary)


def fit_formats(values: dict[str, list[str]]) -> FormatModel:
    """Learn from example values by kind, the ordinary ones among them.

    A fifth of each kind is held out: the threshold lies where nearly all of the
    held-out credentials score higher, and above nearly all ordinary ones.
    Without credentials nothing passes.
    """
    learned = {kind: Automaton(v for k, v in enumerate(found) if k % 5) for kind, found in sorted(values.items()) if found}
    ordinary = [learned.pop(kind) for kind in ORDINARY if kind in learned] or [Automaton([])]
    model = FormatModel(list(learned.values()), ordinary, float("inf"))
    held = {kind: [model.score(v) for v in found[::5]] for kind, found in values.items() if found}
    common = [score for kind in ORDINARY for score in held.pop(kind, [])] or [0.0]
    if not held:
        return model
    return model._replace(threshold=float(max(np.quantile(common, 0.999), min(np.quantile(scores, 0.02) for scores in held.values()))))


def _examples(tokens: DataFrame) -> dict[str, list[str]]:
    """The first ``EXAMPLES`` distinct values of each kind in hash order.

    Hashes are spread evenly, so a kind's count tells below which hash they lie,
    and only about twice as many values are sorted, however many there are.
    """
    values = tokens.select(F.explode("tokens").alias("t")).select("t.kind", "t.value").where("kind != 'token'").distinct()
    place = F.xxhash64("value")
    below = F.lit(False)
    for row in values.groupBy("kind").count().collect():
        highest = min((1 << 63) - 1, (2 * EXAMPLES + 100 << 64) // row["count"] - (1 << 63))
        below |= (F.col("kind") == row.kind) & (place <= highest)
    first = F.row_number().over(Window.partitionBy("kind").orderBy(place, "value"))
    found: dict[str, list[str]] = {}
    for row in values.where(below).withColumn("n", first).where(F.col("n") <= EXAMPLES).orderBy("kind", "n").collect():
        found.setdefault(row.kind, []).append(row.value)
    return found


def _with_spans(tokens: DataFrame, model: FormatModel) -> DataFrame:
    """Replace column ``tokens`` by ``spans``: the base spans, and tokens that the model passes."""

    @F.arrow_udf("array<boolean>")
    def credential(values: pa.Array) -> pa.Array:
        return pa.array([[model.score(v) >= model.threshold for v in row or []] for row in values.to_pylist()], pa.list_(pa.bool_()))

    others = tokens.withColumn("_others", F.filter("tokens", lambda t: t["kind"] == "token"))
    judged = others.withColumn("_pass", credential(F.col("_others.value")))
    passed = F.filter(F.arrays_zip("_others", "_pass"), lambda x: x["_pass"])
    span = lambda kind, t: F.struct(kind.alias("kind"), t["start"].alias("start"), t["end"].alias("end"))
    added = F.transform(passed, lambda x: span(F.lit("format"), x["_others"]))
    base = F.transform(F.filter("tokens", lambda t: t["kind"].isin(*KINDS)), lambda t: span(t["kind"], t))
    return judged.withColumn("spans", F.concat(base, added)).drop("tokens", "_others", "_pass")


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in code points) of every document.

    Base spans always stay; tokens that a learned format explains add ``format``
    spans. Texts are read once, whole; null and empty ones have no spans.
    Repeated rows give repeated results.
    """
    tokens = stored(documents.select("doc_id", spans_column("text").alias("tokens")), "secret-tokens")
    return _with_spans(tokens, fit_formats(_examples(tokens)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    order = F.create_map(*(F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)))
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _same_as(kind: str) -> Callable[[Column], Column]:
    return lambda x: F.when(x == kind, x)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    kinds = F.col("spans.kind")
    counts = [F.size(F.array_compact(F.transform(kinds, _same_as(kind)))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = spans_text(F.filter("spans", lambda s: s["kind"] != "format"))
    return found.select("doc_id", *counts[:3], F.sha2(base, 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"), counts[3])


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with its spans, overlapping ones joined, replaced by ``[secret]``."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(model: FormatModel, text: Column) -> Column:
    """Texts without their secrets, found and replaced in one step, so that a task keeps one Python worker."""

    @F.arrow_udf(StringType())
    def redact(texts: pa.Array) -> pa.Array:
        changed, new = np.zeros(len(texts), bool), []
        for row, whole, found in _found(texts):
            spans = [(start, end) for kind, start, end, value in found if kind in KINDS or kind == "token" and model.score(value) >= model.threshold]
            if spans:
                changed[row] = True
                new.append(without_spans(whole, spans))
        return pc.replace_with_mask(texts, pa.array(changed), pa.array(new, texts.type))

    return redact(text)


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced and ``n_chars`` brought in line.

    All rows and columns stay; formats are learned from all texts first.
    """
    tokens = stored(documents.select(spans_column("text").alias("tokens")), "secret-tokens")
    model = fit_formats(_examples(tokens))
    found = documents.select(F.struct("*").alias("row"), redacted(model, F.col("text")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))
