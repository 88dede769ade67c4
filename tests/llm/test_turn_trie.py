"""The trie of openings against one that compares all prefixes.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from millrace.llm import turn_trie
from millrace.llm.turn_trie import Dense, Indexed, Node, Sparse, insert, prefix_trie, turn_lists

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected(rows, extra=()):
    talks = {c: [] for c in extra}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for r in sorted((r for r in rows if r[0] is not None), key=order):
        talks.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        childless = [m for m in below if not any(o[:len(m)] == m and len(o) > len(m) for o in below)]
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in below), len(childless),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def talks(seed, n):
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        hot = c % 3 == 0  # a third of all conversations are equal
        length = 4 if hot else rng.choice([1, 2, 3, 5, 12])
        for t in range(length):
            rows.append((c, t if c % 7 else t * 10, rng.choice(["user", None]) if not hot and t > 2 else "user",
                         "same" if hot else rng.choice(["é", "same", "", None, "longer text"]), "clash"))
    rows += [(n, None, "user", "first", ""), (n, 0, "user", "b", ""), (n, 0, "user", "a", ""), (n, 0, "user", "a", ""), (None, 0, "user", "x", "")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,per_task", [(1, 200_000), (2, 40), (3, 7)])
def test_equals_comparison_of_all_prefixes(spark, monkeypatch, seed, per_task):
    monkeypatch.setattr(turn_trie, "TURNS_PER_TASK", per_task)
    rows = talks(seed, 90)
    got = prefix_trie(turn_lists(spark.createDataFrame(rows, SCHEMA).repartition(5)))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    lists = turn_lists(spark.createDataFrame([(5, 0, "user", "hi", "")], SCHEMA))
    bare = spark.createDataFrame([(3, []), (4, [])], lists.schema)
    assert sorted(map(tuple, prefix_trie(lists.unionByName(bare)).collect()), key=str) == expected([(5, 0, "user", "hi", "")], (3, 4))
    assert [tuple(r) for r in prefix_trie(bare).collect()] == expected([], (3, 4))


def test_no_conversations(spark):
    assert prefix_trie(turn_lists(spark.createDataFrame([], SCHEMA))).collect() == []


def test_long_conversations_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(turn_trie, "CHUNK", 10)
    monkeypatch.setattr(turn_trie, "TURNS_PER_TASK", 400)
    rows = [(c, t, "user", "x" if t < 300 or c < 20 else str(c), "") for c in (*range(15), 20, 21) for t in range(310)]
    got = {(r["conv_id"], r["depth"]): r for r in prefix_trie(turn_lists(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(got) == 311 + 20
    ids = ",".join(map(str, range(15)))
    assert got[0, 310]["ends_sha256"] == hashlib.sha256(ids.encode()).hexdigest()
    assert (got[0, 0]["n_leaves"], got[0, 300]["n_children"], got[0, 0]["saved_tokens"]) == (3, 3, 300 * 16 + 10 * 14)


def test_nodes_change_layout_as_they_fill():
    root, kinds = Node(b""), []
    for byte in random.Random(1).sample(range(256), 256):
        insert(root, bytes([byte, 7]), byte)
        kinds.append(type(root.below))
    assert [kinds.count(k) for k in (Sparse, Indexed, Dense)] == [16, 32, 208]
    assert [(b, kid.row) for b, kid in root.below.items()] == [(b, b) for b in range(256)]
