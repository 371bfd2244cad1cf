"""The conversation trie against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from martops.llm import conversation_trie
from martops.session import read_table

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def brute_trie(rows):
    stored = defaultdict(list)
    for conv, turn, role, text in rows:
        stored[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    turns = {conv: [t[2:] for t in sorted(found)] for conv, found in stored.items()}
    members, ends, rebuilt = defaultdict(list), defaultdict(list), {}
    for conv in sorted(turns):
        h = zlib.crc32(str(conv).encode()) % 6
        rebuilt[conv] = tuple(turns.get(conv - conv % 100, [])[:h] + turns[conv][h:])
        for d in range(len(rebuilt[conv]) + 1):
            members[rebuilt[conv][:d]].append(conv)
        ends[rebuilt[conv]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].decode()) if node else 0
        found = [below[c] for c in children[node]]
        below[node] = (sum(f[0] for f in found) or 1, saved + sum(f[1] for f in found))
    return {
        (m[0], len(node)): (members[node[:-1]][0] if node else None, len(m), len(children[node]), *below[node],
                            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items()
    }


def found_trie(frame):
    rows = conversation_trie.prefix_trie(frame).collect()
    found = {(r.conv_id, r.depth): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


def check(spark, rows):
    assert found_trie(spark.createDataFrame([(*r, "extra") for r in rows], COLUMNS)) == brute_trie(rows)


def test_shared_beginnings(spark):
    """Few different turns, missing first conversations, short ones, null and repeated turns."""
    rng = random.Random(1)
    rows = []
    for conv in rng.sample(range(1, 700), 250) + [0, 100, 300]:
        for turn in range(rng.choice([1, 2, 3, 4, 6, 9])):
            rows.append((conv, turn if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]), rng.choice(["hi", "", None, "where is é?", "▁😀"])))
    check(spark, rows + rows[:40])


def test_role_and_text_are_kept_apart(spark):
    check(spark, [(1, 0, "a", "bc"), (2, 0, "ab", "c"), (3, 0, "", "abc"), (4, 0, "abc", "")])


def test_one_conversation_over_many_partitions(spark, monkeypatch):
    """A conversation with most of all turns, and its copy, cross partition and block borders."""
    monkeypatch.setattr(conversation_trie, "_BLOCK", 16)
    rng = random.Random(2)
    long = [(t, "user", f"turn {rng.randrange(50)}") for t in range(900)]
    rows = [(conv, *t) for conv in (205, 207) for t in long] + [(207, 2000, "user", "more"), (200, 0, "user", "start"), (3, 1, "user", "x")]
    check(spark, rows)


def test_a_beginning_that_most_conversations_share(spark):
    check(spark, [(conv, turn, "user", "same" if conv % 9 else f"own {conv}") for conv in range(3000) for turn in range(2)])


def test_without_rows(spark):
    assert found_trie(spark.createDataFrame([], COLUMNS)) == {}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    rows = [tuple(r) for r in read_table(spark, folder, "conversations").select("conv_id", "turn", "role", "text").collect()]
    found = {(r.conv_id, r.depth): tuple(r[2:]) for r in conversation_trie.conversation_prefixes(spark, folder).collect()}
    assert found == brute_trie(rows)
