"""SentencePiece segmentation with seeded merge-dropout, and lossless decoding.

Encoding merges neighbouring pieces in the order of the vocabulary's scores.
With dropout, a keyed hash decides for each candidate merge whether the agenda
skips it, so a text gets other segmentations under other seeds, always the same
ones under the same seed, and each decodes to the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martops.llm.text_arrays import mix, release_memory
from martops.session import read_table

SPACE = "▁"
#: Units between which no vocabulary piece reaches: blanks with the word after them.
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Share of candidate merges that are skipped.
DROPOUT = 0.1
#: Units remembered per process when nothing is skipped, and the greatest length of units that are split together.
_REMEMBERED, _SHORT = 150_000, 32
#: Size of the tables that merges are looked up in, as a power of two.
_SLOT_BITS = 20
#: Most texts and bytes that are encoded together (a longer text stands alone), and units that are split together.
_TEXTS, _BYTES, _UNITS = 256, 1 << 20, 1 << 16


class Vocabulary(NamedTuple):
    """Pieces by id, ids of the pieces that texts may hold, and the order in which those merge."""

    pieces: list[str]
    ids: dict[str, int]
    order: list[int]
    first_byte: int


def load_vocabulary(path: str) -> Vocabulary:
    """Read a BPE model with byte fallback; the result is a few megabytes and travels with the tasks."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    normal = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    order = sorted(normal, key=lambda i: (-model.get_score(i), i))
    return Vocabulary(pieces, {pieces[i]: i for i in normal}, order, pieces.index("<0x00>"))


class Splitter:
    """Splits units, skipping a share of the candidate merges.

    A hash of the key, the place of a candidate and its two pieces decides
    whether it is skipped, so the same two pieces may merge in one place and not
    in another. Characters without a piece are numbered from ``_CHAR`` on and
    spelled in bytes at the end.
    """

    _CHAR = 1 << 20
    _SPREAD = 0x9E3779B97F4A7C15

    def __init__(self, vocabulary: Vocabulary, key: int, dropout: float) -> None:
        self.vocabulary, ids = vocabulary, vocabulary.ids
        self.order = np.array(vocabulary.order, np.int32)
        self.none = np.int32(len(self.order))
        self.char_ids = np.arange(0x110000, dtype=np.int32) + self._CHAR
        left, right, ranks = [], [], []
        for rank, i in enumerate(vocabulary.order):
            piece = vocabulary.pieces[i]
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
            for k in range(1, len(piece)):
                if piece[:k] in ids and piece[k:] in ids:
                    left.append(ids[piece[:k]])
                    right.append(ids[piece[k:]])
                    ranks.append(rank)
        pairs = np.array(left, np.int64) << 21 | np.array(right, np.int64)
        by_pair = np.argsort(pairs)
        self.pairs, self.ranks = pairs[by_pair], np.array(ranks, np.int32)[by_pair]
        self.slots = self._hashed()
        self.rank_of = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        self.key, self.skipped = mix(np.array([key], np.uint64)), int(dropout * (1 << 32))

    def _slot(self, pairs: np.ndarray, level: int) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(self._SPREAD + 2 * level * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def _hashed(self) -> list[np.ndarray]:
        """Tables from hashed pairs to their places in ``pairs``; pairs that lose their slot move to the next table."""
        slots, left = [], np.arange(len(self.pairs), dtype=np.int32)
        while len(left):
            table = np.zeros(1 << _SLOT_BITS, np.int32)
            slot = self._slot(self.pairs[left], len(slots))
            table[slot] = left
            slots.append(table)
            left = left[table[slot] != left]
        return slots

    def _places(self, first: np.ndarray, size: int) -> np.ndarray:
        """Hashed places of ``size`` characters from each first one on."""
        return mix((first[:, None] + np.arange(size, dtype=np.uint64)) ^ self.key)

    def _ranks(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of pieces; ``none`` where there is no merge or it is skipped.

        A candidate is the same pair in the same place only once, so deciding
        when it comes up equals deciding when the agenda reaches it.
        """
        shape = left.shape
        wanted = (left.astype(np.int64) << 21 | right).ravel()
        at = self.slots[0][self._slot(wanted, 0)]
        merges = self.pairs[at] == wanted
        for level in range(1, len(self.slots)):
            other = np.flatnonzero(~merges)
            there = self.slots[level][self._slot(wanted[other], level)]
            at[other] = there
            merges[other] = self.pairs[there] == wanted[other]
        if self.skipped:
            merges &= (places.ravel() ^ wanted.view(np.uint64)) * np.uint64(self._SPREAD) >> np.uint64(32) >= self.skipped
        return np.where(merges, self.ranks[at], self.none).reshape(shape)

    def _skips(self, pair: int, place: int) -> bool:
        return ((place ^ pair) * self._SPREAD & 0xFFFFFFFFFFFFFFFF) >> 32 < self.skipped

    def _spelled(self, pieces: list[int]) -> bytes:
        first = self.vocabulary.first_byte
        ids = [i for p in pieces for i in ([p] if p < self._CHAR else [first + b for b in chr(p - self._CHAR).encode()])]
        return np.array(ids, np.int32).tobytes()

    def split_long(self, unit: str, place: int = 0) -> bytes:
        """One unit of any length, from an agenda of candidate merges: best rank first, then the leftmost."""
        pieces = self.char_ids[np.array([unit]).view(np.uint32)]
        places = self._places(np.array([place], np.uint64), len(unit))[0]
        ranks = self._ranks(pieces[:-1], pieces[1:], places[:-1])
        places = places.tolist()
        after, before, pieces = list(range(1, len(unit) + 1)), list(range(-1, len(unit))), pieces.tolist()
        agenda = [(rank, i, pieces[i], pieces[i + 1]) for i, rank in enumerate(ranks.tolist()) if rank < self.none]
        heapify(agenda)
        while agenda:
            rank, i, left, right = heappop(agenda)
            j = after[i]
            if pieces[i] != left or j >= len(pieces) or pieces[j] != right:
                continue
            pieces[i], pieces[j], after[i] = int(self.order[rank]), -1, after[j]
            before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(pieces) and (rank := self.rank_of.get(pair := pieces[a] << 21 | pieces[b])) is not None and not self._skips(pair, places[a]):
                    heappush(agenda, (rank, a, pieces[a], pieces[b]))
        return self._spelled([p for p in pieces if p >= 0])

    def split(self, units: list[str], first: np.ndarray | None = None, most: int = 1 << 30) -> list[bytes]:
        """Piece ids of many short units, as bytes of 32-bit integers.

        ``first`` has the place of each unit's first character (0 if not given).
        Units of more than ``most`` characters stay empty.
        Units of one length are split together: in every round each makes the
        merge that its agenda has on top.
        """
        out: list[bytes] = [b""] * len(units)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        first = np.zeros(len(units), np.uint64) if first is None else first
        for size in np.unique(lengths[lengths <= most]):
            index = np.flatnonzero(lengths == size)
            pieces = self.char_ids[np.array([units[i] for i in index], f"<U{size}").view(np.uint32).reshape(-1, size)]
            places = self._places(first[index], size)
            ranks = np.column_stack((self._ranks(pieces[:, :-1], pieces[:, 1:], places[:, :-1]), np.full(len(index), self.none)))
            while len(index):
                row = np.arange(len(index))
                best = ranks.argmin(axis=1)
                rank = ranks[row, best]
                open_ = rank < self.none
                if not open_.all():
                    self._store(out, index[~open_], pieces[~open_])
                    index, pieces, places, ranks, best, rank = index[open_], pieces[open_], places[open_], ranks[open_], best[open_], rank[open_]
                    row = row[: len(index)]
                width = pieces.shape[1]
                if not len(index):
                    break
                pieces[row, best] = self.order[rank]
                keep = np.ones(pieces.shape, bool)
                keep[row, best + 1] = False
                pieces, places, ranks = (x[keep].reshape(-1, width - 1) for x in (pieces, places, ranks))
                ranks[row, best] = np.where(best < width - 2, self._ranks(pieces[row, best], pieces[row, np.minimum(best + 1, width - 2)], places[row, best]), self.none)
                inner = row[best > 0]
                at = best[inner]
                ranks[inner, at - 1] = self._ranks(pieces[inner, at - 1], pieces[inner, at], places[inner, at - 1])
        return out

    def _store(self, out: list[bytes], index: np.ndarray, pieces: np.ndarray) -> None:
        whole, step = np.ascontiguousarray(pieces).tobytes(), 4 * pieces.shape[1]
        for k, i in enumerate(index.tolist()):
            out[i] = whole[k * step : (k + 1) * step]
        for k in np.flatnonzero((pieces >= self._CHAR).any(axis=1)):
            out[index[k]] = self._spelled(pieces[k].tolist())


class Encoder:
    """Encodes texts; without dropout it remembers how short units were split."""

    def __init__(self, vocabulary: Vocabulary, seed: int, dropout: float) -> None:
        self.splitter = Splitter(vocabulary, seed, dropout)
        self.known: dict[str, bytes] = {}
        self.mark = np.array([vocabulary.first_byte + b for b in SPACE.encode()], np.int32).tobytes()

    def _split(self, units: list[str], first: np.ndarray) -> list[bytes]:
        """Piece ids of units whose first characters have the given places."""
        out: list[bytes] = []
        for k in range(0, len(units), _UNITS):
            out += self.splitter.split(units[k : k + _UNITS], first[k : k + _UNITS], _SHORT)
        for k, unit in enumerate(units):
            if len(unit) > _SHORT:
                out[k] = self.splitter.split_long(unit, int(first[k]))
        return out

    def _recall(self, units: list[str]) -> list[bytes]:
        """Piece ids of units that are split alike everywhere."""
        wanted = set(units)
        if len(self.known) + len(wanted) > _REMEMBERED:
            self.known.clear()
        missing = list(wanted - self.known.keys())
        found = dict(zip(missing, self._split(missing, np.zeros(len(missing), np.uint64)), strict=True))
        self.known.update((u, ids) for u, ids in found.items() if len(u) <= _SHORT)
        return [found[u] if u in found else self.known[u] for u in units]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text.

        The place of a candidate merge is the text's hash plus the position in
        the text, so every occurrence of a word is split on its own. A mark that
        stands for a blank in pieces is spelled in bytes when a text has it.
        """
        parts = [[_UNIT.findall(SPACE + part.replace(" ", SPACE)) if part else [] for part in text.split(SPACE)] for text in texts]
        units = list(chain.from_iterable(chain.from_iterable(parts)))
        if self.splitter.skipped:
            counts = np.array([sum(map(len, part)) for part in parts], np.int64)
            start = np.concatenate(([0], np.cumsum(np.fromiter(map(len, units), np.int64, len(units)))))
            begin = start[np.cumsum(counts) - counts]
            keys = np.array([int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest()) for text in texts], np.uint64)
            found = iter(self._split(units, np.repeat(keys - begin.astype(np.uint64), counts) + start[:-1].astype(np.uint64)))
        else:
            found = iter(self._recall(units))
        return [np.frombuffer(self.mark.join([b"".join(islice(found, len(part))) for part in row]), np.int32) for row in parts]


class Decoder:
    """Turns piece ids back into the text they came from, however it was split."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.spelled = [piece.replace(SPACE, " ").encode() for piece in vocabulary.pieces]
        first = vocabulary.first_byte
        self.spelled[first : first + 256] = [bytes([b]) for b in range(256)]

    def decode(self, ids: list[int]) -> str:
        """Every stretch between spelled marks starts with one blank that encoding added."""
        spelled = self.spelled
        whole = b"".join([spelled[i] for i in ids])
        return SPACE.encode().join(part[1:] for part in whole.split(SPACE.encode())).decode()


def text_column(vocabulary: Vocabulary, pieces: Column) -> Column:
    """Texts from piece ids; null for null."""
    decoders: list[Decoder] = []

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        if not decoders:
            decoders.append(Decoder(vocabulary))
        return pa.array([None if ids.as_py() is None else decoders[0].decode(ids.as_py()) for ids in column], pa.string())

    return decode(pieces)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut rows (id, text) into parts that are encoded together."""
    start = size = 0
    for row, length in enumerate(pc.binary_length(batch.column(1)).fill_null(0).to_pylist()):
        if row > start and (size + length > _BYTES or row - start == _TEXTS):
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if len(batch):
        yield batch.slice(start)


def encode_documents(documents: DataFrame, model_path: str, seed: int = 17, dropout: float = DROPOUT) -> DataFrame:
    """doc_id, pieces, n_pieces and ``restored``: whether decoding gives the text again.

    Null and empty texts have no pieces and count as restored. Repeated rows are
    encoded alike. A few hundred texts or one long text are held at a time.
    """
    vocabulary = load_vocabulary(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(vocabulary, seed, dropout), Decoder(vocabulary)
        for batch in batches:
            for part in _parts(batch):
                texts = [text or "" for text in part.column(1).to_pylist()]
                rows = encoder.encode(texts)
                sizes = np.array([len(row) for row in rows], np.int64)
                pieces = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(np.concatenate(rows)))
                restored = [decoder.decode(row.tolist()) == text for row, text in zip(rows, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pieces, pa.array(sizes), pa.array(restored)], ["doc_id", "pieces", "n_pieces", "restored"])
            release_memory()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, pieces array<int>, n_pieces long, restored boolean")


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, split with merge-dropout."""
    return encode_documents(read_table(spark, folder, "documents"), tokenizer_model())
