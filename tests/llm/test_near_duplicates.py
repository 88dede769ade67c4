"""Classes and link counts against all pairs compared one by one."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from millrace.llm import components, near_duplicates as near


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    n = len(rows)
    sets = [grams(t) for _, t in rows]
    label, links = list(range(n)), [0] * n
    for a in range(n):
        for b in range(a):
            if (rows[a][1] or "") == (rows[b][1] or "") or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0:
                links[a] += 1
                links[b] += 1
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    ids = defaultdict(list)
    for (i, _), x in zip(rows, label):
        ids[x].append(i)
    return {i: (min(ids[x]), k) for (i, _), x, k in zip(rows, label, links)}


def corpus():
    """Made-up texts: groups of copies with a few words changed, exact copies, a shared opening, short and odd texts."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randint(0, 5000)}"
    texts = []
    for size in (40, 12, 5, 2):
        base = [word() for _ in range(rng.randint(60, 300))]
        for _ in range(size):
            own = base[:]
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    opening = " ".join(word() for _ in range(30))
    texts += [opening + " " + " ".join(word() for _ in range(80)) for _ in range(60)]
    texts += [texts[0]] * 9 + [texts[45]] * 3 + ["", None, "", "one", "one", "one two", "a b c d e", "a b  c d e", " a b c d e f", "x " * 4000]
    rng.shuffle(texts)
    return [(i * 2 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1500, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near.near_duplicates(docs).collect()}
    expected = brute_force(rows)
    assert got == expected
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for c, _ in expected.values()}


def test_odd_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None)],
                                 "doc_id long, text string")
    got = sorted(map(tuple, near.near_duplicates(docs).collect()), key=str)
    assert got == [(4, 4, 3), (4, 4, 3), (None, 4, 3), (None, 4, 3), (None, None, 0)]
    assert sorted(map(tuple, near.drop_near_duplicates(docs).collect()), key=str) == [(4, "a b c d e f"), (None, None)]
    assert near.near_duplicates(docs.where("false")).count() == 0


def test_posterior_bound_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(0)
    least = near.least_matches(0.8)
    equal = rng.random((200_000, near.STEP * near.STEPS)) < 0.8
    upto = np.cumsum(equal, 1)[:, near.STEP - 1::near.STEP]
    assert (upto >= least).all(1).mean() > 0.99999
    assert least[0] > 8 and least[-1] > 70


def test_components(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert got == label
