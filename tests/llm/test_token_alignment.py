"""Token alignment against one that decodes every token. Texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from martops.llm import token_alignment
from martops.session import read_table

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_alignment(texts):
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    alphabet = token_alignment.byte_level_alphabet()
    a_bytes = lambda i: bytes(alphabet[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    out, links, counts = {}, {}, Counter()
    for key, text in texts.items():
        out[key], links[key] = (0, 0, 0, ""), []
        if not text:
            continue
        sides = []
        for ids, spell in ((a.encode(" " + text, add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)):
            spelled = [spell(i) for i in ids]
            sides.append((ids, list(accumulate(map(len, spelled))), b"".join(spelled)))
        if any(s[2] != (" " + text).encode() for s in sides):
            continue
        cuts = sorted(set(sides[0][1]) & set(sides[1][1]))
        groups = [([], []) for _ in cuts]
        for side, (ids, ends, _) in enumerate(sides):
            for i, end in zip(ids, ends, strict=True):
                groups[bisect_left(cuts, end)][side].append(i)
        links[key] = [(a_side[-1], b_side[-1]) for a_side, b_side in groups]
        digest = hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest()
        counts.update(links[key])
        out[key] = (len(sides[0][0]), len(sides[1][0]), len(cuts), digest)
    best = {}
    for (_, piece), n in counts.items():
        best[piece] = max(best.get(piece, 0), n)
    return {k: (n_a, n_b, n, len(links[k]), sum(counts[x] == best[x[1]] for x in links[k]), sum(counts[x] for x in links[k]), digest) for k, (n_a, n_b, n, digest) in out.items()}


def check(rows, texts):
    expected = brute_alignment(texts)
    assert len(rows) == len(expected)
    for r in rows:
        want = expected[r.doc_id]
        assert tuple(r[1:]) == want, r


def test_odd_texts_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_SIZE", 100)
    texts = [
        None, "", " ", "a", "plain words and plain words", "  two blanks\n\n\ttab ", "é ü ñ naïve", "漢字仮名 龘靐齉", "😀👩‍👩‍👧 🏳️‍🌈x", "a▁b", "▁", "<|endoftext|> <s> </s> <unk> <0x41>",
        "nul\x00here", "ᚠᛇᚻ ꙮ", "é́", "x" * 300, "  　", "𐍈𐍈 mixed 𝔘𝔫𝔦", "\r\n\r\n",
    ]
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, links int").repartition(3)
    aligned, pairs = token_alignment.align_tokens(docs, *FILES)
    check(aligned.collect(), dict(enumerate(texts)))
    assert pairs.agg({"count": "sum"}).first()[0] == sum(r.n_links for r in aligned.collect())


def test_without_rows(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES)[0].count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, data_dir, name):
    texts = {r.doc_id: r.text for r in read_table(spark, f"{data_dir}/{name}", "documents").collect()}
    check(token_alignment.document_alignment(spark, f"{data_dir}/{name}").collect(), texts)
