"""Document operators against plain Python, exact round trips and held-out labels.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martops.llm import automata, fingerprints, jaccard_join, mixing, pieces, quality, secrets, sharding, toxicity
from martops.session import read_table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tokens string"


def table(spark, texts, sources=("a",)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in text.split())


ODD = [None, "", "   \n", "one", "one", "Two words", "two  WORDS", "é" * 5000, "x " * 3000]


def brute_groups(texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_similar_documents_match_all_pairs(spark):
    texts = list(ODD)
    passage = prose(1, 90)
    for k in range(12):
        base = prose(100 + k, 40 + 60 * k)
        texts += [base] + [edited(base, 10 * k + j, 0.01 * (j + 1)) for j in range(5)]
    texts += [f"{passage} {prose(500 + k, 5 + 3 * k)}" for k in range(25)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(table(spark, texts)).collect()}
    assert found == brute_groups(texts)


def test_group_whose_members_are_barely_similar(spark):
    """Many sets of such a group are linked to other members but not to the leading one."""
    base = prose(7, 150, 5000)
    texts = [edited(base, k, 0.02 + 0.001 * k) for k in range(60)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(table(spark, texts)).collect()}
    expected = brute_groups(texts)
    assert found == expected
    assert 1 < len({group for _, group in expected.values()}) < len(texts)


def test_similar_documents_of_a_table(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    rows = documents.orderBy("doc_id").collect()
    expected = brute_groups([r.text for r in rows])
    found = jaccard_join.similar_documents(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {rows[i].doc_id: (n, rows[g].doc_id) for i, (n, g) in expected.items()}


def test_keep_one_of_each_group(spark):
    base = prose(3, 80)
    docs = table(spark, [base, edited(base, 1, 0.01), prose(4, 80), None, "", base])
    kept = jaccard_join.keep_one(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], COLUMNS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert jaccard_join.similar_documents(empty).count() == 0
    assert toxicity.score_documents(empty, labels).count() == 0
    assert quality.score_quality(empty, labels).count() == 0
    assert secrets.find_secrets(empty).count() == 0
    assert mixing.mix_sizes(empty).count() == 0
    assert sharding.shard_documents(empty).count() == 0
    assert fingerprints.compare_fingerprints(empty).count() == 0


def test_pieces_round_trip_under_any_seed(spark):
    path = pieces.tokenizer_model()
    texts = [*ODD, "a▁b ▁▁ c▁", "tabs\tand\nlines 😀 ", "  leading", prose(5, 300)]
    seen = set()
    for seed in (1, 2):
        rows = pieces.encode_documents(table(spark, texts), path, seed, 0.3).collect()
        assert len(rows) == len(texts) and all(r.restored for r in rows)
        seen.add(tuple(r.pieces[-1] if r.pieces else -1 for r in rows) + tuple(r.n_pieces for r in rows))
    assert len(seen) == 2


def test_pieces_without_dropout_are_the_usual_ones():
    import sentencepiece

    path = pieces.tokenizer_model()
    usual = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["Hello  world", prose(6, 50), "naïve café 😀 " + "z" * 60, "the " * 20]
    encoder = pieces.Encoder(pieces.load_vocabulary(path), 1, 0.0)
    assert [row.tolist() for row in encoder.encode(texts)] == [usual.encode(t) for t in texts]


def test_dropout_decides_for_every_occurrence():
    vocabulary = pieces.load_vocabulary(pieces.tokenizer_model())
    text = "international " * 400
    row = pieces.Encoder(vocabulary, 3, 0.1).encode([text, "other", text])
    assert row[0].tolist() == row[2].tolist() == pieces.Encoder(vocabulary, 3, 0.1).encode([text])[0].tolist()
    words = Counter("|".join(vocabulary.pieces[i] for i in row[0]).replace("|▁", " ▁").split())
    whole = pieces.Encoder(vocabulary, 3, 0.0).encode(["international"])[0]
    assert len(words) > 5
    assert words["|".join(vocabulary.pieces[i] for i in whole)] > 40


def test_agenda_and_rounds_agree():
    splitter = pieces.Splitter(pieces.load_vocabulary(pieces.tokenizer_model()), 5, 0.3)
    units = [f"▁{w}" for w in "international misunderstanding straßenbahn 12345678 aaaaaaaaaa x".split()]
    assert splitter.split(units) == [splitter.split_long(u) for u in units]


def test_secret_spans_and_redaction(spark):
    rng = random.Random(9)
    token = lambda n, letters="0123456789abcdef": "".join(rng.choice(letters) for _ in range(n))
    known = [f"some words api_key: '{token(32)}' end thereabouts" for _ in range(60)]
    split = "secret: token: abcdefghijklmnop"  # the first keyword takes the second as its value
    plain = ["ordinary paragraph without anything", None, "", split]
    upper = f"leftover {token(32, '0123456789ABCDEF')} here"
    docs = table(spark, [*known, *plain, upper])
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert all({s.kind for s in found[i]} == {"assign", "hex"} for i in range(60))
    assert not any(found[60 + k] for k in range(4))
    redacted = {r.doc_id: r for r in secrets.redact_documents(docs).collect()}
    assert redacted[0].text == "some words [secret]' end thereabouts" and redacted[0].n_chars == len(redacted[0].text)
    assert redacted[0].tokens == "extra" and redacted[61].text is None and redacted[60].text == plain[0]


def test_secrets_without_a_keyword(spark):
    """Made-up credentials: short ones of letters and dots, and ones whose middle alone is a known pattern."""
    rng = random.Random(3)
    word = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    short = lambda: f"QX.{word(5, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')}.{word(4, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')}"
    long = lambda: f"ZK_{word(20, '0123456789abcdef')}_{word(6, 'GHIJKLMNOPQRSTUVWXYZ')}"
    words = lambda: " ".join(word(rng.randrange(4, 16), "abcdefghijklmnoprstuvw") for _ in range(20))
    taught = [f"{words()} password: {make()} {words()} 10.{k}.20.{k + 7}" for k in range(150) for make in (short, long)]
    alone = [short(), long(), "192.168.100.21", "2024-11-30/12", "notwithstanding."]
    docs = table(spark, [*taught, *[f"see {value} there" for value in alone]])
    found = {r.doc_id: r.text for r in secrets.redact_documents(docs).collect()}
    assert [found[300 + k] for k in range(5)] == ["see [secret] there"] * 2 + [f"see {value} there" for value in alone[2:]]


def test_tokens_beside_known_patterns():
    """Tokens inside a known pattern are left out, in random texts as in a long one full of made-up credentials."""
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(["token=", "secret: ", "AKIA", "0123456789abcdef0", "ABCDEFGHIJKLMN", " ", "'", "xyz."]) for _ in range(12))
        base = secrets.base_spans(text)
        tokens = {m.span() for m in secrets.TOKEN.finditer(text) if not any(a <= m.start() and m.end() <= b for _, a, b, _ in base)}
        assert {(a, b) for kind, a, b, _ in secrets.token_spans(text) if kind == "token"} == tokens
    full = "password=abcdefgh12345678 " * 160_000
    begin = time.process_time()
    assert sum(kind == "assign" for kind, *_ in secrets.token_spans(full)) == 160_000
    assert time.process_time() - begin < 20


def test_examples_are_the_first_of_each_kind(spark):
    values = [("hex", f"{i:016x}") for i in range(6000)] + [("plain", f"word{i}") for i in range(10)]
    rows = spark.createDataFrame([([{"kind": kind, "value": value}],) for kind, value in values], "tokens array<struct<kind: string, value: string>>")
    found = secrets._examples(rows)
    hashed = spark.createDataFrame(values, "kind string, value string").where("kind = 'hex'").orderBy(F.xxhash64("value")).limit(secrets.EXAMPLES)
    assert found["hex"] == [r.value for r in hashed.collect()] and len(found["plain"]) == 10


def test_automaton_prefers_its_own_format():
    rng = random.Random(2)
    keys = ["KEY-" + "".join(rng.choice("0123456789") for _ in range(12)) for _ in range(300)]
    learned = automata.Automaton(keys[:250])
    assert len(learned.counts) < 60
    assert min(map(learned.log_likelihood, keys[250:])) > learned.log_likelihood("understandably-so")


def test_toxicity_learns_a_pair_of_terms():
    rng = np.random.default_rng(4)
    rows = [sorted({int(rng.integers(10, 200)), *[b for b, on in ((1, a), (2, c)) if on]}) for a, c in rng.random((4000, 2)) < 0.5]
    labels = np.array([1.0 if {1, 2} <= set(r) else 0.0 for r in rows])
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    model = toxicity.fit_machine(np.concatenate(rows).astype(np.int32), offsets, labels)
    score = model.margins(np.array([1, 2, 1, 2]), np.array([0, 2, 3, 4]))
    assert score[0] > 0 > max(score[1:])


def test_toxicity_learns_a_pair_of_terms_that_tell_nothing_alone():
    """Each of the two terms is in 30% of toxic and of other documents, but only toxic ones have both."""
    rng = np.random.default_rng(4)
    rows, labels = [], []
    for share, toxic in zip(rng.random(4000), rng.random(4000) < 0.3, strict=True):
        both = [1, 2] if share < 0.3 else []
        one = [1] if share < 0.3 else [2] if share < 0.6 else []
        rows.append(sorted({*map(int, rng.integers(10, 200, 8)), *(both if toxic else one)}))
        labels.append(float(toxic))
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    model = toxicity.fit_machine(np.concatenate(rows).astype(np.int32), offsets, np.array(labels))
    score = 1 / (1 + np.exp(-model.margins(np.array([1, 2, 1, 2]), np.array([0, 2, 3, 4]))))
    assert score[0] >= toxicity.THRESHOLD > max(score[1:])


@pytest.mark.parametrize("score,label,least", [(toxicity.score_documents, "toxic", 0.9), (quality.score_quality, "quality", 0.97)])
def test_scores_rank_held_out_labels(spark, data_dir, score, label, least):
    folder = f"{data_dir}/sf0.1"
    labels = read_table(spark, folder, "labels")
    rows = score(read_table(spark, folder, "documents"), labels).join(labels, "doc_id").where("held_out").select("score", label).toPandas()
    rank, y = rows["score"].rank().to_numpy(), rows[label].to_numpy()
    area = (rank[y == 1].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (len(y) - y.sum()))
    assert area >= least and rows["score"].between(0, 1).all()


def test_mix_meets_targets(spark):
    sources = ["b", None, "a", "c"]
    docs = table(spark, [*[prose(k, 1 + k % 40) for k in range(2000)], None, ""], sources)
    rows = mixing.mix_sizes(docs).toPandas()
    again = mixing.mix_sizes(docs).toPandas()
    assert rows.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1e-6 * by["size"].sum()
    assert (by.target <= 2 * by["size"] + 1e-6).all() and (abs(by.taken - by.target) <= 40).all()
    mixed = Counter(r.doc_id for r in mixing.mixed_documents(docs).select("doc_id").collect())
    assert mixed == Counter({r.doc_id: r.copies for r in rows.itertuples() if r.copies})


def test_shards_hold_the_same_mixture(spark):
    docs = table(spark, [*[prose(k, 5) for k in range(997)], *["copy"] * 300], ["a", "a", "b", None])
    rows = sharding.shard_documents(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(rows) == 1297
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    share = rows.groupby(["source", "shard"], dropna=False).size()
    assert all(n.max() - n.min() <= 2 for _, n in share.groupby(level=0, dropna=False))


def test_fingerprints_of_neighbours(spark):
    texts = [*ODD, *[prose(k, 200) for k in range(20)]]
    rows = {r.doc_id: r for r in fingerprints.compare_fingerprints(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        size = len(text) // 4
        changed = text[: len(text) - size] + following[:size]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert rows[3].fingerprint == rows[4].fingerprint and rows[3].near_next == 1.0
    assert all(rows[i].near_edited > rows[i].near_next for i in range(len(ODD), len(texts) - 1))


def test_pipeline_stages(spark, sf001):
    import corpus_pipeline

    assert os.environ.get("TOKENIZER_DIR")
    docs = read_table(spark, sf001, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
    assert docs.count() > 0
