"""Manifests against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from millrace.llm import merkle

SCHEMA = "doc_id long, text string, source string, leaf string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(leaves, fanout):
    """(root, siblings of each leaf with their side, from the bottom)."""
    steps = [[] for _ in leaves]
    at, nodes = list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = nodes[p // fanout * fanout:][:fanout]
            steps[i].append((run[:p % fanout], run[p % fanout + 1:]))
            at[i] = p // fanout
        nodes = [H(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], steps


def leaf_of(doc_id, text):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))


def expected(rows, fanout):
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    groups = {}
    for doc_id, text, source, _ in rows:
        groups.setdefault(source, []).append((doc_id, leaf_of(doc_id, text), leaf_of(doc_id, text and text.lower())))
    names = sorted(groups, key=order)
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (order(r[0]), r[1]))
        trees.append(proofs([r[1] for r in groups[name]], fanout))
    root, tops = proofs([t[0] for t in trees], fanout)
    out = []
    for name, (subroot, steps), top in zip(names, trees, tops):
        for (doc_id, leaf, copy), own in zip(groups[name], steps):
            siblings = "".join("".join(a) + "".join(b) for a, b in own + top)
            folded = copy
            for a, b in own + top:
                folded = H(*a, folded, *b)
            out.append((doc_id, leaf, subroot, root, H(siblings), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("fanout,sizes", [(2, [1, 2, 3, 8, 9, 70, 33]), (3, [300, 28, 1, 27]), (16, [17, 1, 16]), (2, [5])])
def test_equals_a_tree_built_level_by_level(spark, fanout, sizes):
    rng = random.Random(fanout)
    rows = []
    for g, size in enumerate(sizes):
        source = None if g == 2 else "sé" * (g % 2) + f"{g}"
        rows += [(rng.randrange(10 ** 6) if i else None, rng.choice([None, "", "Ab c", "É", "lower"]), source, "clash") for i in range(size)]
    rows += rows[:2]  # repeated rows
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    small = F.lower("text")
    got = merkle.manifest(frame, "doc_id", "source", merkle.row_hash([F.col("doc_id"), F.col("text")]),
                          merkle.row_hash([F.col("doc_id"), small]), fanout)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, fanout)


def test_row_hash_takes_lengths_in_bytes(spark):
    row = spark.createDataFrame([(12, "É:", None)], "a long, b string, c string")
    got = row.select(merkle.row_hash([F.col("a"), F.col("b"), F.col("c")])).first()[0]
    assert got == H("2:12", "3:É:", "-")


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle.manifest(empty, "doc_id", "source", F.col("leaf")).collect() == []
