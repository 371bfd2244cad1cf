"""Align the tokens of two tokenizers by the bytes that they stand for.

Both tokenizers say which characters a token spans. Where both have a token that
ends with the same character, the text can be cut. Inside a character of several
bytes these spans cannot tell tokens apart, so the tokens there are placed by the
bytes that they decode to. Last tokens before a cut are linked, and links are
counted over all documents: the counts tell which tokens of one vocabulary
correspond to which of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martops.session import read_table, stored

#: Characters of text whose links are looked up together; a longer text is on its own.
BLOCK_SIZE = 1 << 21
#: Different words that a process remembers, about, and words that are aligned together.
_REMEMBERED, _TOGETHER = 300_000, 1000
_B_IDS = 1 << 24
#: White space as Unicode defines it, and words with the white space before them. Pieces such as
#: ``;\\r`` join a carriage return to what it follows, so no word ends before one.
_SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_SPACES}]*[^{_SPACES}]+(?:\\r[{_SPACES}]*[^{_SPACES}]*)*|[{_SPACES}]+")
#: A word that words under study follow, so that they need not start a text.
_BEFORE = " a"


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """What each token id decodes to, and its decimal form for digests."""

    def __init__(self, spelled: list[bytes], inner: str, last: str) -> None:
        self.spelled = spelled
        self.sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        width = len(str(len(spelled))) + 1
        self.inner, self.last = (np.array([f"{i}{mark}" for i in range(len(spelled))], f"S{width}") for mark in (inner, last))


class Aligner:
    """A byte-level and a SentencePiece tokenizer over the same texts."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_level_alphabet()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        spelled = [bytes(alphabet[c] for c in t) if alphabet.keys() >= set(t) else t.encode() for t in tokens]
        self.a_words = Vocabulary(spelled, ",", "|")
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        spelled = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.b_words = Vocabulary(spelled, ",", ";")
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}
        if any(re.search(f"[^▁][▁{_SPACES.replace(chr(13), '')}]", n) for n in names):
            raise ValueError("a piece reaches over the border between a word and the white space after it")

    @staticmethod
    def byte_ends(ids: np.ndarray, spans: np.ndarray, character_ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where each token ends, in bytes.

        A token ends with its last character unless it shares that with the
        next token or spans none; then its place follows from the next token
        that does, and from the bytes in between.
        """
        ends = character_ends[spans[:, 1]]
        whole = (spans[:, 0] < spans[:, 1]) & np.concatenate((spans[1:, 1] > spans[:-1, 1], [True]))
        whole[-1], ends[-1] = True, character_ends[-1]
        if whole.all():
            return ends
        until = np.cumsum(sizes[ids])
        anchors = np.flatnonzero(whole)
        anchor = anchors[np.searchsorted(anchors, np.arange(len(ids)))]
        return ends[anchor] - (until[anchor] - until)

    def _tokens(self, whole: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers and their ends; None unless both decode to ``whole``, which starts with a blank."""
        numbers = lambda pairs: np.fromiter(chain.from_iterable(pairs), np.int64, 2 * len(pairs)).reshape(-1, 2)
        a, b = self.a.encode(whole, add_special_tokens=False), self.b.encode(whole[1:], return_type="offset_mapping", return_bytes=False)
        data, a_ids, b_ids = whole.encode(), a.ids, b["ids"]
        if any(b"".join([v.spelled[i] for i in ids]) != data for v, ids in ((self.a_words, a_ids), (self.b_words, b_ids))):
            return None
        starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        character_ends = np.concatenate((starts, [len(data)]))
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        b_spans = numbers(b["offsets"]) + 1  # these leave out the blank
        return a_ids, self.byte_ends(a_ids, numbers(a.offsets), character_ends, self.a_words.sizes), b_ids, self.byte_ends(b_ids, b_spans, character_ends, self.b_words.sizes)

    def _align_words(self, words: list[str]) -> list[tuple | None]:
        """Align words that may follow each other in a text; None for words that don't decode to themselves."""
        found = self._tokens(_BEFORE + "".join(words))
        if found is None:
            return [None] if len(words) == 1 else [self._align_words([w])[0] for w in words]
        a, a_ends, b, b_ends = found
        a_cut, b_cut = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        text = np.empty(len(a) + len(b), f"S{max(self.a_words.inner.itemsize, self.b_words.inner.itemsize)}")
        text[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = np.where(a_cut, self.a_words.last[a], self.a_words.inner[a])
        text[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = np.where(b_cut, self.b_words.last[b], self.b_words.inner[b])
        links = a[a_cut] * _B_IDS + b[b_cut]
        borders = len(_BEFORE) + np.concatenate(([0], np.cumsum([len(w.encode()) for w in words])))
        a_at, b_at, cut_at = (np.searchsorted(ends, borders, "right").tolist() for ends in (a_ends, b_ends, a_ends[a_cut]))
        width, text, links = text.itemsize, text.tobytes(), links.tobytes()
        return [
            (text[width * (a_at[k] + b_at[k]) : width * (a_at[k + 1] + b_at[k + 1])].replace(b"\0", b""), links[8 * cut_at[k] : 8 * cut_at[k + 1]],
             a_at[k + 1] - a_at[k], b_at[k + 1] - b_at[k])
            for k in range(len(words))
        ]

    def align(self, texts: list[str | None]) -> list[tuple[bytes, bytes, int, int] | None]:
        """Groups (``a1,a2|b1;a3|b2,b3``), links and numbers of tokens per text; None where there are none.

        Neither tokenizer has a token that reaches over the border between a
        word and the white space after it, so every different word is aligned
        once and remembered, with the white space before it.
        """
        split = [_WORD.findall(" " + text) if text else [] for text in texts]
        wanted = set(chain.from_iterable(split))
        if len(self.known) > _REMEMBERED:  # words that are still in use come back from the older ones
            self.known, self.older = {}, self.known
        self.known.update((w, self.older[w]) for w in wanted & self.older.keys())
        missing = wanted - self.known.keys()
        last = {w for w in missing if w[-1] in _SPACES or "▁" in w}  # only at a text's end, or spelled otherwise
        words = list(missing - last)
        for k in range(0, len(words), _TOGETHER):
            part = words[k : k + _TOGETHER]
            self.known.update(zip(part, self._align_words(part), strict=True))
        self.known.update((w, self._align_words([w])[0]) for w in last)
        out = []
        for row in split:
            found = [self.known[w] for w in row]
            if not found or None in found:
                out.append(None)
                continue
            groups, links, n_a, n_b = zip(*found, strict=True)
            out.append((b"".join(groups)[:-1], b"".join(links), sum(n_a), sum(n_b)))
        return out


_ALIGNED = "block long, doc_id long, n_a long, n_b long, groups_sha256 string, links array<int>, asked array<long>, times array<long>"


def _aligned(byte_level: str, pieces: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align texts block by block; ``links`` are places in the block's list of different links, kept by its first document."""
    aligner, block = Aligner(byte_level, pieces), TaskContext.get().partitionId() << 32

    def finish(ids: list, found: list[tuple | None]) -> pa.RecordBatch:
        groups, links, n_a, n_b = zip(*[row or (b"", b"", 0, 0) for row in found], strict=True)
        asked, place, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True, return_counts=True)
        cuts = np.concatenate(([0], np.cumsum([len(row) // 8 for row in links]))).astype(np.int32)
        digests = [hashlib.sha256(row).hexdigest() if row else "" for row in groups]
        first = lambda values: pa.array([values] + [None] * (len(ids) - 1), pa.list_(pa.int64()))
        places = pa.ListArray.from_arrays(pa.array(cuts), pa.array(place.astype(np.int32)))
        columns = [pa.array([block] * len(ids)), pa.array(ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(digests), places, first(asked), first(times)]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _ALIGNED.split(", ")])

    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), (t.as_py() for t in batch.column(1)), strict=True):
            if texts and held + len(text or "") > BLOCK_SIZE:
                yield finish(ids, aligner.align(texts))
                ids, texts, held, block = [], [], 0, block + 1
            held += len(text or "")
            ids.append(doc_id)
            texts.append(text)
    if texts:
        yield finish(ids, aligner.align(texts))


def _judged(aligned: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the counts of a block's links for each of its documents."""
    order = np.argsort(counts["place"].to_numpy())
    count, best = counts["count"].to_numpy()[order], counts["best"].to_numpy()[order]
    links = aligned["links"].combine_chunks()
    cuts = links.offsets.to_numpy() - links.offsets[0].as_py()
    place = links.flatten().to_numpy()
    sums = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[cuts])
    n_links = pa.array(np.diff(cuts).astype(np.int64))
    best_links = sums((count == best)[place].astype(np.int64)) if len(place) else np.zeros(len(aligned), np.int64)
    total = sums(count[place]) if len(place) else np.zeros(len(aligned), np.int64)
    columns = [aligned["doc_id"], aligned["n_a"], aligned["n_b"], n_links, n_links, pa.array(best_links), pa.array(total), aligned["groups_sha256"]]
    return pa.table(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """Aligned documents, and how often each pair of tokens is linked.

    ``byte_level`` and ``pieces`` are the two tokenizers' files; their contents
    travel with the tasks. Documents have the number of tokens, groups and links,
    the links whose pair is the most frequent one of its piece, the sum of all
    links' counts and a digest of the groups. Null and empty texts, and texts
    that a tokenizer does not give back exactly, have none. Repeated rows count
    each; other columns are ignored; an empty table gives no rows.

    A block of documents asks for the count of each different link once, so a
    link that is everywhere is looked up once per block, not once per use.
    """
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        models = a.read(), b.read()
    aligned = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _aligned(*models, batches), _ALIGNED), "aligned")
    asked = aligned.where("asked IS NOT NULL").select("block", F.posexplode(F.arrays_zip("asked", "times")).alias("place", "link"))
    asked = asked.select("block", "place", F.col("link.asked").alias("link"), F.col("link.times").alias("times"))
    pairs = asked.groupBy("link").agg(F.sum("times").alias("count")).withColumn("b", F.col("link") % _B_IDS)
    pairs = pairs.join(pairs.groupBy("b").agg(F.max("count").alias("best")), "b")
    pairs = stored(pairs.select(F.expr(f"link DIV {_B_IDS}").alias("a"), "b", "link", "count", "best"), "token-links")
    counts = asked.join(pairs, "link").select(F.col("block").alias("asking"), "place", "count", "best")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    judged = aligned.drop("asked", "times").groupBy("block").cogroup(counts.groupBy("asking")).applyInArrow(_judged, schema)
    return judged, pairs.select("a", "b", "count", "best")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document aligned between the two tokenizers in the folder that TOKENIZER_DIR names."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")
    return align_tokens(read_table(spark, folder, "documents"), *paths)[0]
